"""Test the distributed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product
from math import asin, cos, dist, radians, sin

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, desc_nulls_last

from marketloom.operators import profiling
from marketloom.operators.components import connected_components
from marketloom.operators.fuzzy import (
    fingerprint,
    find_fuzzy_matches,
    find_one_edit_links,
)
from marketloom.operators.histograms import HistogramSpec, compute_histograms
from marketloom.operators.nearest import EARTH_RADIUS_M, nearest_neighbors
from marketloom.operators.ordering import with_row_number, top_n, with_running_totals
from marketloom.operators.quantiles import exact_percentiles, percentile_name
from marketloom.operators.reshaping import create_literal_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def edit_distance(first: str, second: str) -> int:
    costs = list(range(len(second) + 1))
    for row, a in enumerate(first, start=1):
        previous, costs = costs, [row]
        for column, b in enumerate(second):
            costs.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def find_connected_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def make_random_words(
    seed: int, count: int, length_range: tuple[int, int]
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("ABC", k=rng.randint(*length_range)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize(
    "sortable_values", [1_000_000, 1], ids=["coarse grid", "both grids"]
)
def test_exact_percentiles_match_full_sort(spark, sortable_values):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(0, 1e6, 900),
        "crowded": 1000 + rng.random(900) * 1e-7,
        "one hot value": np.concatenate(
            [np.zeros(600), [-0.0], rng.integers(-3, 4, 300)]
        ),
        "extreme": np.array([-1e300, -5e-324, 5e-324, 1e-300, 1.0, 1e300]),
        None: np.array([4.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_literal_df(
        spark,
        [*rows, ("spread", None), ("spread", float("nan")), ("unknown", None)],
        "g string, x double",
    )
    percents = (0, 1, 10, 50, 95, 100)
    actual = {
        row.g: row
        for row in exact_percentiles(
            df, ["x"], percents, ["g"], sortable_values
        ).collect()
    }
    assert set(actual) == set(groups)
    for name, values in groups.items():
        assert actual[name].value_count == len(values)
        percentiles = [actual[name][percentile_name(percent)] for percent in percents]
        assert percentiles == pytest.approx(
            np.percentile(values, percents), rel=1e-13, abs=0
        )


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), key, rng.choice([None, -2, 5]))
        for key in range(1500)
    ]
    df = create_literal_df(spark, rows, "g string, k int, v int")
    totals = with_running_totals(df, [desc("k")], {"total": "v"}, ["g"]).collect()
    for group in ("hot", "cold", None):
        expected = list(
            accumulate(value or 0 for name, _, value in reversed(rows) if name == group)
        )
        actual = sorted(
            (row for row in totals if row.g == group), key=lambda row: -row.k
        )
        assert [(row.total, row.total_overall) for row in actual] == [
            (total, expected[-1]) for total in expected
        ]


def test_running_totals_are_deterministic_after_shuffle_output_loss(spark):
    totals_df = with_running_totals(
        spark.range(5000).selectExpr("hash(id) AS k"), ["k"], {"place": "1"}
    )
    rows_before = sorted(totals_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(totals_df.collect()) == rows_before
    assert [row.place for row in rows_before] == list(range(1, 5001))


def test_top_n_matches_row_number_order(spark):
    df = create_literal_df(
        spark,
        [(key, None if key % 9 == 0 else key % 4) for key in range(300)],
        "k int, v int",
    )
    order_by = [desc_nulls_last("v"), "k"]
    numbered_rows = sorted(with_row_number(df, order_by).collect())
    assert [row.list_position for row in numbered_rows] == list(range(1, 301))
    assert sorted(top_n(df, order_by, 280).collect()) == numbered_rows[:280]
    assert with_row_number(df.limit(0), order_by).collect() == []


def test_histogram_edges_are_exact(spark):
    tenths = range(-37, 264)
    df = create_literal_df(spark, [(tenth / 10,) for tenth in tenths], "x double")
    expected = Counter(
        min(int(Fraction(tenth + 37, 300) * 60) + 1, 60) for tenth in tenths
    )
    assert {
        row.bin_no: row.row_count
        for row in compute_histograms(df, [HistogramSpec("x", 60, {})]).collect()
    } == expected


def test_histograms_handle_log_constant_and_null_expressions(spark):
    df = create_literal_df(
        spark, [(value,) for value in (None, 0.0, 2.0, 6.0, 18.0, 54.0)], "x double"
    )
    expressions = {"log": "log10(x)", "constant": "7", "nothing": "NULL"}
    bins = compute_histograms(
        df,
        [HistogramSpec(expr, 3, {"name": name}) for name, expr in expressions.items()],
    ).collect()
    assert [(row.name, row.row_count) for row in sorted(bins)] == [
        *(("constant", count) for count in (0, 6, 0)),
        *(("log", count) for count in (1, 1, 2)),
    ]
    assert (sorted(bins)[0].bin_low, sorted(bins)[2].bin_high) == (6.5, 7.5)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 1200)),
        *((rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(60)),
        (9, 9),
    ]
    assert dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    ) == find_connected_components(edges)


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    words = make_random_words(5, 250, (5, 7))
    df = create_literal_df(spark, zip(words + words[:9]), "word string")
    word_by_node = {
        bytes(node): word
        for node, word in df.selectExpr(fingerprint("word"), "word").collect()
    }
    links = [
        (word_by_node[bytes(a)], word_by_node[bytes(b)])
        for a, b in find_one_edit_links(df, "word").collect()
    ]
    assert all(edit_distance(a, b) == 1 for a, b in links)
    all_pairs = [
        (a, b)
        for a, b in product(words, repeat=2)
        if a < b and edit_distance(a, b) == 1
    ]
    assert find_connected_components(links) == find_connected_components(all_pairs)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_max_edits(spark, max_edits):
    probes = make_random_words(6, 120, (1, 9))
    targets = make_random_words(7, 120, (1, 9))
    matches_df = find_fuzzy_matches(
        create_literal_df(
            spark, [(1, probe) for probe in probes], "k int, probe string"
        ),
        create_literal_df(
            spark,
            [(k, target) for k in (1, 2) for target in targets],
            "k int, target string",
        ),
        ["k"],
        max_edits,
    )
    distances = (
        (1, probe, target, edit_distance(probe, target))
        for probe, target in product(probes, targets)
    )
    assert sorted(matches_df.collect()) == [
        match for match in distances if match[-1] <= max_edits
    ]


def test_missingness_profile_detects_numeric_strings_and_missing_columns(spark):
    rows = [
        ("1", "1", 0.0),
        ("2", "2", None),
        ("-0.0", "0", float("nan")),
        ("4", "4", 1.0),
        ("5", "x", 1.0),
    ]
    df = create_literal_df(
        spark, [*rows, (" 0", None, 1.0)], "mostly string, partly string, number double"
    )
    assert profiling.profile_missingness(
        df, ["mostly", "partly", "number", "absent"]
    ).collect() == [
        ("mostly", True, 0, 0.0, 2),
        ("partly", True, 1, 1 / 6, None),
        ("number", True, 2, 2 / 6, 1),
        ("absent", False, None, None, None),
    ]


def test_one_edit_links_detect_edits_anywhere_in_long_strings(spark):
    text = "".join(random.Random(8).choices("ABCDEFGH", k=200))
    variants = [
        text[:pos] + char + text[pos + skip :]
        for pos in (0, 63, 64, 128, 199)
        for char, skip in (("Z", 1), ("Z", 0))
    ]
    variants += [text + "Y", text[1:], text[:64] + text[65:], text[:-1]]
    df = create_literal_df(
        spark, zip([text, *variants, "XX" + text[2:]]), "word string"
    )
    assert connected_components(find_one_edit_links(df, "word")).groupBy(
        "root"
    ).count().first()[1] == len(variants)


def test_nearest_neighbors_match_brute_force_for_dense_sparse_and_polar_points(spark):
    rng = random.Random(9)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.gauss(40, stddev), rng.gauss(7, stddev))
        for stddev in (1, 1e-2, 1e-5)
        for _ in range(30)
    ]
    coords += [
        (0.0, 179.99),
        (0.0, -179.99),
        (0.0, 180.0),
        (90.0, 0.0),
        (90.0, 99.0),
        (-0.0, 0.0),
        *[(5.0, 5.0)] * 40,
    ]

    def compute_distance_m(a: tuple, b: tuple) -> int:
        unit_vectors = [
            (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
            for lat, lon in (map(radians, a), map(radians, b))
        ]
        return round(2 * EARTH_RADIUS_M * asin(min(dist(*unit_vectors) / 2, 1)))

    for points in (
        dict(enumerate(rng.sample(coords, len(coords)))),
        dict(enumerate(coords[:3])),
    ):
        expected = [
            (point_id, other_id, distance)
            for point_id, coord in points.items()
            for distance, other_id in sorted(
                (compute_distance_m(coord, points[other_id]), other_id)
                for other_id in points
                if other_id != point_id
            )[:5]
        ]
        rows = [(point_id, *coord) for point_id, coord in points.items()]
        df = create_literal_df(spark, rows, "id int, latitude double, longitude double")
        assert sorted(nearest_neighbors(df, 5).collect()) == sorted(expected)
