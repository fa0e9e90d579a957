"""Predefined jobs, each applying one operator with standard parameters to the full `documents` table."""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, get, lit, sha2, size

from footfall.files import new_work_dir
from footfall.llm import bpe, mixing, sharding
from footfall.llm.columns import WORD_PATTERN, text_or_empty
from footfall.llm.fingerprints import fingerprint
from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import drop_common_lines
from footfall.llm.lm_scoring import score_documents
from footfall.llm.quality import rate_quality
from footfall.llm.token_counts import count_tokens

# Weights at the start, middle and end of training: decreasing, increasing and constant schedules averaging 3, 1 and 2.
CURRICULUM = ((3.75, 3.0, 2.25), (0.25, 1.0, 1.75), (2.0, 2.0, 2.0))

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, threshold
    )


SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 90 * (x.n_shingles + y.n_shingles - overlap)
),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each document's quality by length, repetition, and perplexity within its language."""
    return rate_quality(read_documents(spark, data_dir))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by many documents, and report line counts and a hash of each remaining text."""
    cleaned = drop_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


DROPPED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
           trim(unnest(string_split({_LOWER_TEXT}, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
common AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (owner IS NULL OR doc_id = owner), ''))
           AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 16,
    map_folder: str | None = None,
) -> DataFrame:
    """Partition documents into shards of roughly equal byte size. `slot` is a document's position in its shard.

    Reuse a `map_folder` to rebalance the previous assignment instead of starting from scratch. Assignment depends on
    byte size rather than id, so a document's shard after adding one more is not predictable and `grown_shard` is null.
    """
    docs = read_documents(spark, data_dir).withColumns(
        {"size": sharding.record_size(), "text_crc32": crc32(text_or_empty())}
    )
    store = sharding.SlotMapStore(spark, map_folder or new_work_dir(spark, "slot-map"))
    return sharding.assign_shards(docs, n_shards, store).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str = bpe.RANKS_FILE
) -> DataFrame:
    """BPE-encode and decode each text, returning checksums to verify both steps."""
    decoded = bpe.decode(
        bpe.encode(read_documents(spark, data_dir), ranks_file), ranks_file
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, using each document at most twice, ordered by first use."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_schedules_round_robin(docs, CURRICULUM))
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    return plan.select(*columns).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, their restrictiveness category, and the matching sentences."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for estimating pairwise similarity."""
    return fingerprint(read_documents(spark, data_dir))


def held_out_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score all documents with a language model trained on every fold except the held-out one."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(
        held_out_fold
    )
    scores = score_documents(docs, docs.where(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def token_count_report(
    spark: SparkSession, data_dir: str, limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context window of `limit` tokens."""
    return count_tokens(read_documents(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > limit
    )
