"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string"
EXTRA_COLUMN_VALUE = "an extra value"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    seed: int, n_words: int, vocab_size: int = 2000, prefix: str = "w"
) -> str:
    """Generate text with Zipf-distributed word frequencies and 12 words per line."""
    ranks = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=n_words
    )
    return "\n".join(
        " ".join(f"{prefix}{rank}" for rank in ranks[i : i + 12])
        for i in range(0, n_words, 12)
    )


def make_docs(texts: Iterable[str | None], start_id: int = 0) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    duplicate_doc = Doc(-7, generate_text(-7, 60))
    return [
        Doc(-1, None),
        Doc(-2, ""),
        Doc(-3, " \t\r\n\v\f "),
        Doc(
            -4, "Ünï ÉCOLE école x y\x1cz\x00 😀 <|endoftext|> #1 *|* it's", None, None
        ),
        Doc(-5, generate_text(-5, 60_000, 20_000)),
        Doc(-6, "x" * 200_000),
        duplicate_doc,
        duplicate_doc,
        Doc(-7, generate_text(-8, 40)),
        Doc(None, generate_text(-9, 50)),
        Doc(None, None, None, None),
        Doc(2**63 - 1, "one"),
    ]


def create_corpus_df(
    spark: SparkSession, docs: Sequence[Doc], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of `docs` with the given extra string columns, plus one with a dotted name."""
    extras = {name: lit(EXTRA_COLUMN_VALUE) for name in (*extra_columns, "odd.name")}
    return create_df(spark, docs, SCHEMA).repartition(3).withColumns(extras)


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def uses_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
