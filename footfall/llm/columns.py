"""Text column expressions, and a helper for passing input columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    md5,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def hash_columns(*names: str) -> Column:
    """Return a 128-bit hash of the given columns, treating null as distinct from every other value."""
    column_hashes = (
        coalesce(md5(col(name).cast("string")), lit("-")) for name in names
    )
    return unhex(md5(concat(*column_hashes)))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def term_frequencies(df: DataFrame, terms: Column, *keep_cols: str) -> DataFrame:
    """Explode `terms` into one row per distinct term, with `keep_cols`, its 64-bit hash `term`, and its `frequency`.

    Each row's array is sorted and run-length encoded, which avoids a shuffle. `term_index` is the term's zero-based
    index within its input row. A row with no terms yields one row with index 0, a null term and frequency 0.
    """
    hashes = col("hashes")
    ends = col("ends")
    index = coalesce("term_index", lit(0))
    positions = sequence(lit(1), size(hashes))
    run_ends = F.filter(
        positions, lambda end: ~get(hashes, end - 1).eqNullSafe(get(hashes, end))
    )
    return (
        df.select(
            *keep_cols,
            sort_array(transform(terms, lambda term: xxhash64(term))).alias("hashes"),
        )
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer(ends).alias("term_index", "end"))
        .select(
            *keep_cols,
            index.alias("term_index"),
            get(hashes, col("end") - 1).alias("term"),
            (coalesce("end", lit(0)) - coalesce(get(ends, index - 1), lit(0))).alias(
                "frequency"
            ),
        )
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join on `join_keys` using null-safe equality, so that null keys match."""
    right_aliases = {key: f"other_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, "left").drop(
        *right_aliases.values()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, then drop that column. Counts must be positive.

    Rows are exploded in two passes so that no array exceeds 65,536 elements.
    """
    step, count = 1 << 16, col(count_col)
    batch_df = df.withColumn(
        count_col, explode(sequence(count, lit(1), lit(-step).cast("long")))
    )
    return batch_df.withColumn(
        count_col, explode(sequence(lit(1), least(count, lit(step))))
    ).drop(count_col)


class PassthroughColumns:
    """Preserves input columns under temporary aliases to avoid name collisions with an operator's working columns."""

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._aliases = {
            name: f"_carried_{index}" for index, name in enumerate(docs.columns)
        }

    def alongside(self, **working_cols: Column) -> DataFrame:
        """Select the aliased passthrough columns plus `working_cols`, which are computed from the original columns."""
        passthrough_cols = (
            quoted_col(name).alias(alias) for name, alias in self._aliases.items()
        )
        return self._docs.select(
            *passthrough_cols,
            *(column.alias(name) for name, column in working_cols.items()),
        )

    def restored(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input columns and append `result_cols`, each replacing any input column of the same name."""
        columns = {
            name.lower(): col(alias).alias(name)
            for name, alias in self._aliases.items()
        }
        return df.select(
            *(columns | {name: col(name) for name in result_cols}).values()
        )
