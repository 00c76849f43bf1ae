"""Find benchmark items inside documents, with built-in Spark functions only.

A short item has next to no Jaccard similarity with a long document that quotes it, so the search is by
containment: the share of the item's shingles that the document has. As in LSH Ensemble (Zhu et al., 2016) the
index is partitioned by set size, and each partition gets MinHash parameters that suit its sizes:

- A signature is an item's ``k`` least shingle hashes. ``k`` exceeds the number of shingles that the largest
  item of the partition may miss, so a document that reaches the threshold always holds part of the signature.
- The partition's ceiling is the greatest hash in its signatures. A document's own sketch is its hashes up to
  the ceiling of the partitions that it is long enough to contain, so the sketch grows with the document.
- Shingles that many items share, such as those of a question template, rank after all others and enter a
  signature only where it cannot do without them. So a document with the template does not meet every item.

Pairs whose sketches agree often enough are verified on the shingles themselves. No match is lost or invented.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    row_number,
    when,
)

from marketloom.functions.expressions import aliased_columns
from marketloom.llm.documents import ROW_KEY, wrap_with_row_key, let, unwrap_row
from marketloom.operators.joins import broadcast_if_small, join_summary
from marketloom.sources.scratch import keeping_last_table, materialize

_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
_EXTRA_SIGNATURE_HASHES = 2
_COMMON_HASH_ITEM_THRESHOLD = 16


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Add ``contaminated``, the maximum ``containment`` (0 if unmatched) and the matching ``item_ids`` to each row.

    ``items`` has ``item_id`` and ``text``. An item matches when a document contains at least ``threshold`` of its
    distinct ``width``-word shingles; words are lower-cased runs of letters and digits. Null texts, and items or
    documents with fewer than ``width`` words, have no shingles and match nothing. Duplicate items count once,
    and each document row is evaluated on its own text, regardless of its id.
    """
    with keeping_last_table():
        matches_by_doc = find_contained_items(docs, items, threshold, width).groupBy(
            *ROW_KEY
        )
        aggregations = aliased_columns(
            containment="max(containment)", item_ids="sort_array(collect_set(item_id))"
        )
        match_summary = materialize(matches_by_doc.agg(*aggregations))
    return unwrap_row(
        wrap_with_row_key(docs).join(
            broadcast_if_small(match_summary), ROW_KEY, "left"
        ),
        contaminated="containment IS NOT NULL",
        containment="coalesce(containment, 0D)",
        item_ids="coalesce(item_ids, array())",
    )


def find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return one row per match, with the document key, ``item_id`` and exact ``containment``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = materialize(
        _build_item_shingle_sets(
            items, Fraction(threshold).limit_denominator(10_000), width
        )
    )
    texts = wrap_with_row_key(docs).drop("row")
    candidates = materialize(
        _find_candidate_pairs(texts, materialize(_build_signatures(sets, width)), width)
    )
    return _verified(texts, candidates, sets, width)


def _map_word_windows(call_prefix: str, width: int) -> str:
    """Build SQL that applies a function to each sliding window of the ``words`` array.

    ``call_prefix`` is an unclosed function call; the window's words are appended as its final arguments.
    """
    arguments = ", ".join(
        [*(f"words[i + {offset}]" for offset in range(width - 1)), "last_word"]
    )
    return f"transform(slice(words, {width}, size(words)), (last_word, i) -> {call_prefix}{arguments}))"


def _shingles_expr(width: int) -> str:
    return let(_map_word_windows("concat_ws(' ', ", width), words=_WORDS_EXPR)


def _build_item_shingle_sets(
    items: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each item's shingles, minimum overlap (``needed``), size partition and partition signature length."""

    def min_overlap_expr(size: str) -> str:
        return f"(bigint({size}) * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"

    return (
        items.selectExpr("item_id", "string(text) AS text")
        .distinct()
        .selectExpr("item_id", f"array_distinct({_shingles_expr(width)}) AS shingles")
        .withColumn("n_shingles", F.size("shingles"))
        .where("n_shingles > 0")
        .withColumn("size_limit", expr("shiftleft(1L, int(ceil(log2(n_shingles))))"))
        .selectExpr(
            "monotonically_increasing_id() AS item_key",
            "*",
            f"{min_overlap_expr('n_shingles')} AS needed",
            f"size_limit - {min_overlap_expr('size_limit')} + {_EXTRA_SIGNATURE_HASHES} AS signature_length",
        )
    )


def _build_signatures(sets: DataFrame, width: int) -> DataFrame:
    """Return one row per ``min_hash`` in each item's signature. A match contains at least ``needed_hits`` of them."""
    shingle_hash = let(
        f"{_map_word_windows('xxhash64(', width)}[0]", words="split(shingle, ' ')"
    )
    hashes = sets.withColumn(
        "min_hash", explode(expr(f"transform(shingles, shingle -> {shingle_hash})"))
    )
    common_hashes = (
        hashes.groupBy("min_hash")
        .agg(*aliased_columns(n_items="count(*)"))
        .where(f"n_items > {_COMMON_HASH_ITEM_THRESHOLD}")
    )
    item_window = Window.partitionBy("item_key")
    max_misses = col("n_shingles") - col("needed")
    return (
        join_summary(hashes, common_hashes, "min_hash", "left")
        .withColumn(
            "place",
            row_number().over(
                item_window.orderBy(asc_nulls_first("n_items"), "min_hash")
            ),
        )
        .where(
            col("place")
            <= when(isnull("n_items"), col("signature_length")).otherwise(
                max_misses + 1
            )
        )
        .withColumn("needed_hits", count("*").over(item_window) - max_misses)
        .select("min_hash", "item_key", "needed_hits", "size_limit", "needed")
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, width: int
) -> DataFrame:
    """Return document-item pairs where the document has at least ``needed_hits`` hits on the item's signature."""
    partitions = (
        signatures.groupBy("size_limit")
        .agg(F.max("min_hash"), F.min("needed"))
        .collect()
    )
    ceilings = [
        f"IF(size(words) >= {min_overlap + width - 1}, {ceiling}L, NULL)"
        for _, ceiling, min_overlap in partitions
    ]
    sketch = let(
        f"filter({_map_word_windows('xxhash64(', width)}, value -> value <= ceiling)",
        words=_WORDS_EXPR,
        ceiling=f"array_max(array({', '.join(['bigint(NULL)', *ceilings])}))",
    )
    # Repeated passages in a document are counted each time, which can only add candidates.
    return (
        texts.selectExpr(*ROW_KEY, f"explode({sketch}) AS min_hash")
        .join(broadcast_if_small(signatures), "min_hash")
        .groupBy(*ROW_KEY, "item_key", "needed_hits")
        .count()
        .where("count >= needed_hits")
        .select(*ROW_KEY, "item_key")
    )


def _verified(
    texts: DataFrame, candidates: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Return the candidate pairs whose exact shingle containment meets the threshold.

    Each document is scanned once for the shingles of all its candidates. For a page that lists an entire
    benchmark, the cost is therefore the sum of the page and benchmark lengths rather than their product.
    """
    pair_columns = [*ROW_KEY, "item_key", "item_id", "n_shingles", "needed"]
    candidate_shingles = candidates.join(
        broadcast_if_small(sets), "item_key"
    ).repartition(*ROW_KEY)
    candidate_shingles = candidate_shingles.select(
        *pair_columns, explode("shingles").alias("shingle")
    )
    matched_shingles = (
        texts.join(broadcast_if_small(candidates), ROW_KEY, "left_semi")
        .join(
            candidate_shingles.groupBy(*ROW_KEY)
            .agg(collect_set("shingle").alias("wanted"))
            .hint("merge"),
            ROW_KEY,
        )
        .selectExpr(
            *ROW_KEY,
            f"explode(array_intersect({_shingles_expr(width)}, wanted)) AS shingle",
        )
    )
    return (
        candidate_shingles.join(
            matched_shingles.hint("merge"), [*ROW_KEY, "shingle"], "left_semi"
        )
        .groupBy(*pair_columns)
        .agg(*aliased_columns(shared="count(*)"))
        .where("shared >= needed")
        .selectExpr(*ROW_KEY, "item_id", "shared / n_shingles AS containment")
    )
