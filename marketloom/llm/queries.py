"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from marketloom.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    token_store,
    toxicity,
)
from marketloom.llm.tokenizing import tokenizer_definition
from marketloom.sources.scratch import new_scratch_folder
from marketloom.sources.tables import read_table

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return read_table(spark, data_dir, name, declared=False)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a digest of what remains."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum.

    If ``store_dir`` is not set, the store is written to a scratch directory that is removed on application exit.
    """
    scratch = None if store_dir else new_scratch_folder(spark, "tokens")
    store_path = scratch.path if scratch else store_dir
    tokenizer = tokenizer_definition(STORE_TOKENIZER)
    token_store.write_token_store(
        read_corpus_table(spark, data_dir), store_path, tokenizer, STORE_END_ID
    )
    if scratch:
        scratch.remove_at_exit()
    stored_tokens = token_store.read_token_store(spark, store_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language. One of four folds is excluded from training and marked ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, data_dir)
    model = language_id.fit_language_model(docs.where(fold != 2))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the weighted vote of the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(read_corpus_table(spark, data_dir))
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    components = jaccard_join.JaccardJoin(
        read_corpus_table(spark, data_dir)
    ).components()
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).drop("text")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    return toxicity.fit_toxicity_model(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4096-token training sequences."""
    return packing_layout(read_corpus_table(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with token ids replaced by a checksum."""
    pieces = packing.chunk_documents(
        docs, tokenizer_definition(PACKING_TOKENIZER), PACKING_END_ID
    )
    assigned_pieces = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return assigned_pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document quotes benchmark items, how fully, and how many."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark_items
    )
    return flagged.select(
        "doc_id", "contaminated", "containment", size("item_ids").alias("n_items")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
