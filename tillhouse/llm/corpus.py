"""Shared helpers for corpus operators: reading, keying and tokenizing documents.

Operators read only the columns they reference, so other columns can have any name. Null text is
treated as empty. IDs may be null or duplicated, so results are joined back to rows on `doc_key`.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_count,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from tillhouse.session import configure_session

DOC_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"

# Exactly the characters that `\s` matches in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str = "documents") -> str:
    return f"{data_dir}/{name}.parquet"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Return the non-null `doc` key, a struct of ID and text hash that sorts by ID, nulls first."""
    # Match the stored key's type exactly, so joins need no cast and preserve partitioning.
    return struct("doc_id", xxhash64(text_or_empty())).cast(DOC_KEY_TYPE).alias("doc")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `doc` key and `text` of each row."""
    configure_session(docs_df.sparkSession)
    return docs_df.select(doc_key(), text_or_empty())


def select_one_row_per_doc(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of `docs_df` for each `doc` key in `keys_df`.

    Ties between rows with the same ID and text are broken by the other columns, so the result is
    deterministic.
    """
    row = col("row")
    keyed_df = docs_df.select(doc_key(), struct("*").alias("row"))
    deduplicated_df = keyed_df.groupBy("doc").agg(
        min_by(row, to_json(row.dropFields("text"))).alias("row")
    )
    return deduplicated_df.join(keys_df.select("doc"), "doc", "left_semi").select(
        "row.*"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+")).cast("bigint")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate `text` after its first `num_words` words."""
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, num_words.cast("int")), ""
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ID as a string maps to `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
