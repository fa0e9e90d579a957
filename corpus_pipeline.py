"""Turn raw documents into training token ids: filter, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns. See each stage's operator for how it handles nulls, empty and very long texts, duplicate
rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from footfall.llm import bpe, mixing
from footfall.llm.columns import PassthroughColumns
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.jobs import CURRICULUM, read_documents
from footfall.llm.line_dedup import drop_common_lines
from footfall.llm.quality import keep_quality
from footfall.llm.scratch import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or outside the perplexity range for its language."""
    return keep_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents and recompute `n_chars`. No document is dropped."""
    passthrough = PassthroughColumns(docs)
    cleaned_df = drop_common_lines(
        passthrough.alongside(doc_id=col("doc_id"), text=col("text"))
    )
    return passthrough.restored(
        cleaned_df.withColumn("n_chars", length("text").cast("long")), "text", "n_chars"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum and return the rows in training order."""
    passthrough = PassthroughColumns(docs)
    input_df = passthrough.alongside(
        **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return passthrough.restored(
        mixing.mix(input_df, mixing.assign_schedules_round_robin(docs, CURRICULUM))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its byte-level BPE `token_ids` and their count, `n_tokens`. Null text yields no tokens."""
    return (
        bpe.encode(docs)
        .drop("text")
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    scratch = ScratchSpace(spark)
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name)
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
