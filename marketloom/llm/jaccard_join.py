"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: when all sets are sorted by one global ordering, two similar sets must share a
shingle in their short prefixes. This holds for any ordering, so several are applied (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013). The first, by corpus frequency, is indexed to generate
candidate pairs. The others prune the candidates, and the remaining pairs are verified against the actual words.

Documents with identical sets are collapsed into one *node*, so exact duplicates never generate pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.llm.batches import Batches, to_byte_strings, map_batches
from marketloom.llm.blocks import BLOCK_BYTES, BlockedCorpus
from marketloom.llm.documents import MAX_DOC_ID, ROW_KEY, wrap_with_row_key, unwrap_row
from marketloom.llm.shingle_profiles import PROFILE_SCHEMA, Shingler
from marketloom.operators.components import connected_components
from marketloom.operators.joins import broadcast_if_small, join_summary
from marketloom.sources.scratch import keeping_last_table, materialize

_TILE_GROWTH = 16
_SALTS_PER_PARTITION = 4


class JaccardJoin:
    """A similarity self-join over a prefix index of ``docs``, which is built eagerly on construction.

    Each document is represented by its distinct ``width``-word shingles; shorter texts form a single shingle. Two
    documents match when their similarity is at least ``threshold``. Null or blank text has an empty set and matches
    nothing. Every row is a separate document, so duplicate rows match each other. Empty input produces no rows,
    and extra columns are ignored. The remaining parameters affect only performance, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        n_orders: int = 3,
        tile_size: int = 128,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        shingler = self._shingler = Shingler(
            width, Fraction(threshold).limit_denominator(10_000), n_orders
        )
        self._tile_size = tile_size
        with keeping_last_table():
            profiles = BlockedCorpus.of(docs, block_bytes).with_key_counts(
                lambda block: shingler.hashed(block)[0],
                shingler.profiles,
                PROFILE_SCHEMA,
            )
            self._profiles = materialize(
                profiles.withColumn("node", monotonically_increasing_id())
            )
        candidates = self._profiles.where("set_key IS NOT NULL")
        self._nodes = materialize(
            candidates.groupBy("set_key").agg(
                *aliased_columns(node="min(node)", doc_id="min(doc_id)")
            )
        )
        with keeping_last_table():
            self._lists = materialize(self._posting_lists())

    def components(self) -> DataFrame:
        """Assign each input row to a connected component of near duplicates.

        Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.
        ``component_id`` is the minimum id in the component, including the document's own; it is null only if all ids
        are null. ``is_first`` marks the row with that id, with ties broken by the smallest text hash.
        """
        with keeping_last_table():
            set_roots = self._nodes.join(
                broadcast_if_small(self._roots()), "node", "left"
            )
            set_roots = materialize(
                set_roots.selectExpr("set_key", "coalesce(root, node) AS root")
            )
        rows = self._profiles.selectExpr(
            "doc_id",
            f"coalesce(doc_id, {MAX_DOC_ID}) AS doc_key",
            "text_key",
            "n_shingles",
            "set_key",
        )
        members = rows.join(broadcast_if_small(set_roots), "set_key")
        component_stats = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            F.min(struct(*ROW_KEY)).alias("first"),
        )
        doc_columns = ("doc_id", "text_key", "n_shingles")
        component_rows = join_summary(members, component_stats, "root").selectExpr(
            *doc_columns,
            "component_id",
            "component_size",
            "struct(doc_key, text_key) = first AS is_first",
        )
        return component_rows.union(
            rows.where("set_key IS NULL").selectExpr(
                *doc_columns, "doc_id", "1L", "true"
            )
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: their minimum ids (``left_id``, ``right_id``) and ``jaccard``."""
        unconnected = self._tiled_members().selectExpr(
            "*", "node AS node_root", "hub AS hub_root"
        )
        edges = self._links(
            self._hub_pairs().union(self._open_pairs(unconnected, 0, MAX_DOC_ID))
        )
        for side in "ab":
            ids = self._nodes.selectExpr(f"node AS {side}", f"doc_id AS {side}_id")
            edges = edges.join(broadcast_if_small(ids), side)
        return edges.selectExpr(
            "least(a_id, b_id) AS left_id",
            "greatest(a_id, b_id) AS right_id",
            "jaccard",
        )

    def copies(self) -> DataFrame:
        """Return each duplicate's ``doc_id``, with the minimum id that has the same shingle set as ``copy_of``."""
        canonical_ids = broadcast_if_small(
            self._nodes.selectExpr("set_key", "doc_id AS copy_of")
        )
        return (
            self._profiles.join(canonical_ids, "set_key")
            .where("NOT doc_id <=> copy_of")
            .select("doc_id", "copy_of")
        )

    def _may_link(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether sets with these sizes and this overlap meet the Jaccard threshold."""
        numerator, denominator = self._shingler.threshold.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator} >= {numerator} * ({size} + {other_size})"

    def _posting_lists(self) -> DataFrame:
        """Build posting lists of nodes that share a prefix shingle, one row per member. Identical lists are merged.

        ``rest`` counts a member's shingles from that shingle onwards, an upper bound on its overlap with any set that
        shares no earlier shingle. The ``hub`` is the member with the lowest fraction of shingles unique to it.
        """
        postings = (
            self._profiles.join(broadcast_if_small(self._nodes), "node", "left_semi")
            .selectExpr(
                "node",
                "n_shingles AS size",
                "n_shared",
                "posexplode(prefix) AS (position, shingle)",
            )
            .withColumn("rest", expr("n_shared - position"))
        )
        list_stats = (
            postings.groupBy("shingle")
            .agg(
                count("*").alias("n_members"),
                bit_xor(xxhash64("node")).alias("list_id"),
                expr("max(struct(n_shared / size, node, size)) AS hub"),
                expr(f"bool_or({self._may_link('rest', 'size', 'size')}) AS is_useful"),
            )
            .where("n_members > 1 AND is_useful")
            .selectExpr(
                "shingle",
                "list_id",
                "n_members",
                "hub.node AS hub",
                "hub.size AS hub_size",
            )
        )
        return (
            join_summary(postings, list_stats, "shingle")
            .groupBy("list_id", "n_members", "hub", "hub_size", "node", "size")
            .agg(F.max("rest").alias("rest"))
        )

    def _hub_pairs(self) -> DataFrame:
        can_match = self._may_link("least(rest, hub_size)", "size", "hub_size")
        return (
            self._tiled_members()
            .where(can_match)
            .select("hub", "node", "tiles", "tile")
        )

    def _roots(self) -> DataFrame:
        """Find the component ``root`` of each matched ``node`` without comparing all pairs of near duplicates.

        The members of each posting list are first compared with its hub. Those left outside the hub's component are
        then compared with the other members, covering more tiles on each iteration, until they are connected.
        """
        roots = connected_components(self._links(self._hub_pairs()).select("a", "b"))
        first_tile, stop_tile = 0, 1
        while True:
            members = self._tiled_members().where(f"tiles > {first_tile}")
            for name in ("node", "hub"):
                members = members.join(
                    broadcast_if_small(roots.toDF(name, f"{name}_root")), name, "left"
                )
                members = members.withColumn(
                    f"{name}_root", coalesce(f"{name}_root", name)
                )
            members = materialize(members)
            if members.where("node_root <> hub_root").isEmpty():
                return roots
            edges = materialize(
                self._links(self._open_pairs(members, first_tile, stop_tile)).select(
                    "a", "b"
                )
            )
            if not edges.isEmpty():
                roots = connected_components(edges.union(roots))
            first_tile = stop_tile
            stop_tile = _TILE_GROWTH * stop_tile

    def _tiled_members(self) -> DataFrame:
        """Hash-partition the non-hub members of each posting list into ``tiles`` of bounded size."""
        n_tiles = f"ceil(n_members / {self._tile_size})"
        tile_exprs = aliased_exprs(
            tiles=n_tiles, tile=f"pmod(xxhash64(node), {n_tiles})"
        )
        return self._lists.where("node <> hub").selectExpr("*", *tile_exprs)

    def _open_pairs(
        self, members: DataFrame, first_tile: int, stop_tile: int
    ) -> DataFrame:
        """Generate candidate pairs for members not connected to their hub (the ``stray`` column).

        Each is paired with the members in the tile range that belong to another component and pass the positional
        filter. Two unconnected members are paired only in the earlier of their tiles.
        """
        unconnected = members.where("node_root <> hub_root").selectExpr(
            "list_id",
            "hub",
            "struct(tile, node, node_root, size, rest) AS stray",
            f"explode(sequence({first_tile}, least(tiles, {stop_tile}) - 1)) AS probed",
        )
        is_earlier = "tile < stray.tile OR tile = stray.tile AND node < stray.node"
        return (
            members.join(
                unconnected.withColumnRenamed("probed", "tile"),
                ["list_id", "hub", "tile"],
            )
            .where(
                f"node_root <> stray.node_root AND (node_root = hub_root OR {is_earlier})"
            )
            .where(self._may_link("least(rest, stray.rest)", "size", "stray.size"))
            .selectExpr(
                "node", "stray.node AS stray", "tiles", "tile + stray.tile AS tile"
            )
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Apply the remaining prefix filters, verify the pairs and return matches as ``a``, ``b`` and ``jaccard``.

        Each pair is salted with its tile, which spreads one node's pairs over many tasks to avoid skew.
        """
        n_salts = _SALTS_PER_PARTITION * int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pairs = materialize(
            pairs.toDF("x", "y", "tiles", "tile")
            .groupBy(*aliased_columns(a="least(x, y)", b="greatest(x, y)"))
            .agg(*aliased_columns(salt=f"max_by(tile, tiles) % {n_salts}"))
        )
        prefix_filter = "forall(zip_with(a_other_prefixes, b_other_prefixes, (x, y) -> arrays_overlap(x, y)), found -> found)"
        candidates = materialize(
            self._with_both(pairs, "other_prefixes")
            .where(prefix_filter)
            .select(*pairs.columns)
        )
        shingler = self._shingler

        def compute_overlaps(batches: Batches) -> Batches:
            get_shingles = lru_cache(maxsize=2)(shingler.spelled)
            for batch in batches:
                text_pairs = zip(
                    to_byte_strings(batch["a_words"]), to_byte_strings(batch["b_words"])
                )
                set_pairs = (
                    (get_shingles(left), get_shingles(right))
                    for left, right in text_pairs
                )
                sizes = pa.array(
                    [(len(a), len(b), len(a & b)) for a, b in set_pairs],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch(
                    {"a": batch["a"], "b": batch["b"], "sizes": sizes}
                )

        return (
            map_batches(
                self._with_both(candidates, "words"),
                compute_overlaps,
                "a long, b long, sizes array<long>",
            )
            .where(self._may_link("sizes[2]", "sizes[0]", "sizes[1]"))
            .selectExpr(
                "a", "b", "sizes[2] / (sizes[0] + sizes[1] - sizes[2]) AS jaccard"
            )
        )

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Join a profile column onto both sides of materialized pairs. A profile is shuffled once per salt it uses.

        Node and salt form a single struct join key so that Spark cannot reuse a partitioning on the node alone.
        """
        salted_nodes = pairs.selectExpr(
            "explode(array(a, b)) AS node", "salt"
        ).distinct()
        profiles = self._profiles.where(f"{column} IS NOT NULL").join(
            broadcast_if_small(salted_nodes), "node"
        )
        for side in "ab":
            lookup = profiles.selectExpr(
                "struct(node, salt) AS slot", f"{column} AS {side}_{column}"
            )
            pairs = (
                pairs.withColumn("slot", expr(f"struct({side} AS node, salt)"))
                .join(lookup, "slot")
                .drop("slot")
            )
        return pairs


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each component. Null ids sort last.

    Rows without words match nothing and are all kept. Among rows with the same id and text, an arbitrary one is kept.
    """
    with keeping_last_table():
        duplicates = (
            JaccardJoin(docs, threshold, width).components().where("component_size > 1")
        )
        duplicate_keys = materialize(
            duplicates.groupBy(
                coalesce("doc_id", lit(MAX_DOC_ID)).alias("doc_key"),
                "text_key",
                "is_first",
            )
            .count()
            .where("NOT is_first OR count > 1")
        )
    rows = wrap_with_row_key(docs)
    unaffected_rows = rows.join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    canonical_duplicates = rows.join(
        broadcast_if_small(duplicate_keys.where("is_first")), ROW_KEY, "left_semi"
    )
    return unwrap_row(
        unaffected_rows.union(canonical_duplicates.dropDuplicates(ROW_KEY))
    )
