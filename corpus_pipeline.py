"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: ``docs`` is the output of the previous stage, and ``sf_dir`` is the data
directory with the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, regardless of name. A row with null or empty text passes every filter and is packed as an end token.
Null and duplicate ids are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from marketloom.llm.decontamination import flag_contaminated
from marketloom.llm.documents import unwrap_row
from marketloom.llm.jaccard_join import drop_near_duplicates
from marketloom.llm.line_dedup import remove_repeated_chunks
from marketloom.llm.queries import read_corpus_table, packing_layout, toxicity_model
from marketloom.llm.toxicity import score_toxicity
from marketloom.sources.scratch import keeping_last_table, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the ``labels`` table scores as more likely toxic than not."""
    return unwrap_row(
        score_toxicity(
            _select_operator_inputs(docs), toxicity_model(spark, sf_dir)
        ).where("NOT toxic")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines, drop documents left empty as a result, and update ``n_chars``."""
    deduplicated = remove_repeated_chunks(_select_operator_inputs(docs)).where(
        "n_chunks_removed = 0 OR text <> ''"
    )
    updates = {"text": "text"}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("n_chunks_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unwrap_row(deduplicated, **updates)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    flagged = flag_contaminated(
        _select_operator_inputs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unwrap_row(flagged.where("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4096 tokens, returning one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, and its intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with keeping_last_table():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_operator_inputs(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in ``row`` so that result columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
