"""Fuzzy string matching that finds every match within a small edit distance without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_exprs
from marketloom.operators.joins import join_summary
from marketloom.operators.reshaping import explode_rows
from marketloom.sources.scratch import materialize

_BLOCK_LENGTH = 64


def fingerprint(text_expr: str) -> str:
    """Build a SQL expression for the binary SHA-256 digest of a string."""
    return f"unhex(sha2({text_expr}, 256))"


def find_one_edit_links(df: DataFrame, column: str) -> DataFrame:
    """Return edges between ``fingerprint`` values that connect all strings one edit apart.

    Patterns are generated by substituting a wildcard for each character and inserting one at each position.
    Two distinct strings share a pattern if and only if they are one edit apart. Strings sharing a pattern are
    linked to the smallest fingerprint in their group, whose size is at most the alphabet size plus one.
    The strings must not contain ``?``.

    Each pattern is split into blocks, and everything outside the wildcard's block is hashed once as its *context*.
    Only shared contexts are expanded, so a long string with no near-duplicate produces few rows.
    """
    texts = (
        df.selectExpr(f"{column} AS text")
        .distinct()
        .selectExpr("text", f"{fingerprint('text')} AS node")
    )
    # An inserted wildcard makes the pattern one character longer, and its block covers one fewer input character.
    context = "concat(size, ' ', start, ' ', left(text, start), substring(text, start + width - in_gap + 1))"
    blocks = materialize(
        texts.selectExpr("*", "explode(array(0, 1)) AS in_gap")
        .selectExpr("*", "length(text) + in_gap AS size")
        .where("size > 0")
        .selectExpr("*", f"least(int(ceil(size / 2)), {_BLOCK_LENGTH}) AS step")
        .selectExpr("*", "explode(sequence(0, size - 1, step)) AS start")
        .selectExpr("*", "least(step, size - start) AS width")
        .selectExpr(
            "node",
            "in_gap",
            *aliased_exprs(
                context=fingerprint(context),
                block="substring(text, start + 1, width - in_gap)",
            ),
        )
    )
    shared_contexts = blocks.groupBy("context").count().where("count > 1")
    return (
        join_summary(blocks, shared_contexts, "context", "left_semi")
        .selectExpr("*", "explode(sequence(0, length(block) + in_gap - 1)) AS spot")
        .selectExpr(
            "node",
            "context",
            "concat(left(block, spot), '?', substring(block, spot + 2 - in_gap)) AS pattern",
        )
        .selectExpr(
            "node",
            *aliased_exprs(partner="min(node) OVER (PARTITION BY context, pattern)"),
        )
        .where("node <> partner")
    )


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs with equal ``keys`` and an edit ``distance`` up to ``max_edits``.

    Each target is split into ``max_edits + 1`` segments, so any match contains an unchanged segment near its
    original position (Li et al., "Pass-Join", 2011). The segments serve as join keys, and only the resulting
    candidate pairs are compared. Rows with a null key never match.
    """
    n_segments = max_edits + 1

    def segment_start(segment: str) -> str:
        return f"int(target_length * ({segment}) div {n_segments})"

    def extract_segment(text_expr: str, shift: str) -> str:
        return f"substring({text_expr}, {segment_start('piece')} + {shift} + 1, {segment_start('piece + 1')} - {segment_start('piece')})"

    target_segments = (
        targets.select(*keys, "target")
        .distinct()
        .selectExpr(
            "*",
            "length(target) AS target_length",
            f"explode(sequence(0, {max_edits})) AS piece",
        )
        .selectExpr("*", *aliased_exprs(text=extract_segment("target", "0")))
    )

    # Edits before a segment account for its shift; edits after it account for the remaining length difference.
    deltas = range(-max_edits, max_edits + 1)
    alignments = [
        {
            "target_length": f"length(probe) - ({length_diff})",
            "piece": str(segment),
            "shift": str(shift),
        }
        for length_diff in deltas
        for segment in range(n_segments)
        for shift in deltas
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    probe_segments = (
        explode_rows(
            probes.select(*keys, "probe").distinct(), alignments, keep=[*keys, "probe"]
        )
        .where(f"target_length >= 0 AND {segment_start('piece')} + shift >= 0")
        .selectExpr("*", *aliased_exprs(text=extract_segment("probe", "shift")))
    )
    return (
        probe_segments.join(target_segments, [*keys, "target_length", "piece", "text"])
        .selectExpr(
            *keys,
            "probe",
            "target",
            *aliased_exprs(distance=f"levenshtein(probe, target, {max_edits})"),
        )
        .where("distance >= 0")
        .distinct()
    )
