"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row size taken target start length sentences removed spans kept digest locator group "
    "fingerprint score label lang_pred predicted token_ids n_tokens key rank left budget _key_hash"
).split()

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti"],
    "bb": ["sch", "ung", "ört", "eß", "zwi", "heit", "ber", "äck"],
    "cc": ["да", "не", "ско", "ви", "ро", "жу", "ль", "ты"],
}


def generate_text(seed, num_words: int = 60, lang: str = "aa") -> str:
    """Generate deterministic pseudo-word text with six words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 6 == 5) for i, word in enumerate(words))


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table of documents from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=True)) for row in full_rows]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(
    spark: SparkSession, rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame, by default with extra columns to expose name collisions."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return docs.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if add_conflicting_columns
        }
    )


def odd_rows(long_words: int = 30_000) -> list[tuple]:
    """Return edge cases: nulls in every column, empty and very long texts, duplicate rows and ids."""
    return [
        (1, generate_text(1)),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "12345 !!!"),
        (6, generate_text(6), None, None),
        (None, generate_text(7)),
        (None, generate_text(1)),
        (None, None, None, None),
        (8, generate_text(8)),
        (8, generate_text(8)),
        (8, generate_text(9)),
        (-10, generate_text(10, long_words)),
        (11, generate_text(11, lang="bb").upper() + " 漢字 🙂 \x00", "bb", "böcker"),
        (12, "x"),
        (2**63 - 1, generate_text(1).upper()),
    ]


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
