"""Deduplicate runs of consecutive lines across the corpus, using only built-in Spark functions.

Two kinds of content-defined chunks are compared. Passage chunks overlap, are sized by word count and do not depend
on surrounding lines, so they fully cover every duplicate run of more than ``PASSAGE_WORDS`` words.

Line chunks also detect shorter duplicates. Texts are split at the local minima of a rolling hash over their line
hashes, so each boundary depends only on nearby lines. Minima are never adjacent: a chunk has at least two lines, and
three on average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct, xxhash64

from marketloom.llm.documents import ROW_KEY, wrap_with_row_key, let, unwrap_row
from marketloom.operators.joins import broadcast_if_small, join_summary
from marketloom.sources.scratch import keeping_last_table, materialize

PASSAGE_WORDS = 50

_CHUNK_LOCATION_COLUMNS = [*ROW_KEY, "first_line", "n_lines"]
_LINES_EXPR = r"split(text, '\n')"


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_chunks_removed`` and ``n_lines_removed``, keeping all rows.

    Among byte-identical chunks, the first occurrence is kept, ordered by ``doc_id`` (nulls last) and then position.
    Any duplicate run of one or more lines with more than ``PASSAGE_WORDS`` words is removed entirely, though leading
    and trailing blank lines may remain. A shorter run is removed if both occurrences are line chunks with at least
    two non-blank lines. Adjacent or overlapping removed chunks count as one. Null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result.
    """
    multiline_chunks = (
        line_chunks(docs, window)
        .where(r"chunk RLIKE r'\S[^\S\n]*+\n\s*+\S'")
        .drop("chunk")
    )
    with keeping_last_table():
        candidates = _find_candidate_chunks(
            multiline_chunks.unionByName(passage_chunks(docs))
        )
        duplicate_lines = materialize(_find_duplicate_lines(docs, candidates))
    deduplicated_text_expr = let(
        r"concat_ws('\n', transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]))",
        lines=_LINES_EXPR,
    )
    return unwrap_row(
        wrap_with_row_key(docs).join(
            broadcast_if_small(duplicate_lines), ROW_KEY, "left"
        ),
        text=f"IF(removed IS NULL, text, {deduplicated_text_expr})",
        n_chunks_removed="bigint(coalesce(array_size(array_except(removed, transform(removed, i -> i + 1))), 0))",
        n_lines_removed="bigint(coalesce(array_size(removed), 0))",
    )


def _find_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Return a materialized table of each document's chunk locations (``places``) whose hash occurs more than once."""
    with keeping_last_table():
        chunks = materialize(chunks)
        duplicate_hashes = (
            chunks.groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")
        )
        return materialize(
            join_summary(chunks, duplicate_hashes, "chunk_hash", "left_semi")
            .groupBy(*ROW_KEY)
            .agg(collect_set(struct("first_line", "n_lines")).alias("places"))
        )


def _find_duplicate_lines(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return each document's line numbers (``removed``) in candidate chunks that duplicate an earlier chunk.

    Only the candidates in ``suspects`` are compared byte for byte. Every groupBy uses partial aggregation before
    the shuffle.
    """
    chunks_expr = let(
        r"""transform(places, place -> named_struct(
            'first_line', place.first_line,
            'n_lines', place.n_lines,
            'chunk', concat_ws('\n', transform(sequence(0, place.n_lines - 1), i -> lines[place.first_line + i]))))""",
        lines=_LINES_EXPR,
    )
    first_occurrences = (
        wrap_with_row_key(docs)
        .join(broadcast_if_small(suspects), ROW_KEY)
        .selectExpr(*ROW_KEY, f"inline({chunks_expr})")
        .groupBy("chunk")
        .agg(F.min(struct(*_CHUNK_LOCATION_COLUMNS)).alias("place"))
        .select("place.*")
    )
    return (
        suspects.selectExpr(*ROW_KEY, "inline(places)")
        .join(first_occurrences, _CHUNK_LOCATION_COLUMNS, "left_anti")
        .selectExpr(
            *ROW_KEY, "explode(sequence(first_line, first_line + n_lines - 1)) AS line"
        )
        .groupBy(*ROW_KEY)
        .agg(collect_set("line").alias("removed"))
    )


def passage_chunks(docs: DataFrame) -> DataFrame:
    """Return one row per passage chunk with the row key, ``first_line`` (0-based), ``n_lines`` and ``chunk_hash``.

    Each non-blank line yields the shortest run of more than ``PASSAGE_WORDS`` words that starts there, and the
    shortest that ends there. In any longer run, the former covers the beginning and the latter covers each remaining
    line. Two single-line chunks separated by blank lines also form a chunk that includes those blank lines. Words
    are delimited by ASCII whitespace.
    """
    # Indices refer to non-blank lines. ``ends`` is where the shortest run from each ends, or size(filled) if none exists.
    ends_expr = f"""transform(filled, (line, head) -> aggregate(
        sequence(head, least(head + {PASSAGE_WORDS}, size(filled) - 1)),
        named_struct('tail', head, 'n_words', 0),
        (run, i) -> IF(
            run.n_words > {PASSAGE_WORDS}, run, named_struct('tail', i, 'n_words', run.n_words + words[filled[i]])),
        run -> IF(run.n_words > {PASSAGE_WORDS}, run.tail, size(filled))))"""
    # Each start (``head``) is the closest valid start for every end (``tail``) before the end of the next start's run.
    end_range_expr = """sequence(ends[head], greatest(
        ends[head],
        coalesce(get(ends, head + 1), size(filled)) - 1,
        IF(get(filled, head + 1) > line + 1, head + 1, head)))"""
    chunks_expr = let(
        f"""flatten(transform(
            filter(filled, (line, head) -> ends[head] < size(filled)),
            (line, head) -> transform({end_range_expr}, tail -> named_struct(
                'first_line', line,
                'n_lines', filled[tail] - line + 1,
                'chunk_hash', xxhash64(transform(sequence(line, filled[tail]), i -> hashes[i]))))))""",
        lines=_LINES_EXPR,
        hashes="transform(lines, line -> xxhash64(line))",
        words=r"transform(lines, line -> regexp_count(line, r'\S+'))",
        filled="filter(sequence(0, size(lines) - 1), i -> words[i] > 0)",
        ends=ends_expr,
    )
    return (
        wrap_with_row_key(docs)
        .where("text IS NOT NULL")
        .selectExpr(*ROW_KEY, f"inline({chunks_expr})")
    )


def line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return one row per line chunk with the row key, ``first_line``, ``n_lines``, ``chunk`` text and ``chunk_hash``.

    Line numbers are 0-based. The rolling hash is a cyclic polynomial over the hashes of the last ``window`` lines.
    Null texts produce no chunks.
    """
    if not 1 <= window < 64:
        raise ValueError("the window must hold 1 to 63 lines")
    lagged_hashes = {
        lag: f"coalesce(get(hashes, i - {lag}), 0L)" for lag in range(1, window)
    }
    rotated_hashes = [
        f"(shiftleft({line_hash}, {shift}) | shiftrightunsigned({line_hash}, {64 - shift}))"
        for shift, line_hash in lagged_hashes.items()
    ]
    chunks_expr = let(
        r"""transform(slice(cuts, 2, size(cuts)), (next_cut, n) -> named_struct(
            'first_line', cuts[n],
            'n_lines', next_cut - cuts[n],
            'chunk', concat_ws('\n', transform(sequence(cuts[n], next_cut - 1), i -> lines[i]))))""",
        lines=_LINES_EXPR,
        hashes="transform(lines, line -> xxhash64(line))",
        rolling=f"transform(hashes, (own, i) -> {' ^ '.join(['own', *rotated_hashes])})",
        cuts="""filter(sequence(0, size(lines)), i -> i = 0 OR i = size(lines) OR (
            i >= 2 AND i <= size(lines) - 2 AND get(rolling, i) < least(get(rolling, i - 1), get(rolling, i + 1))))""",
    )
    return (
        wrap_with_row_key(docs)
        .where("text IS NOT NULL")
        .selectExpr(*ROW_KEY, f"inline({chunks_expr})")
        .withColumn("chunk_hash", xxhash64("chunk"))
    )
