"""Convert raw documents to token ids: filter by language, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_stream, language, mixing, pieces, simhash
from tillhouse.llm.corpus import read_table
from tillhouse.llm.piece_model import PieceModel
from tillhouse.session import materialize, release_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled rows and drop documents that match no language.

    Texts that are null or have no letters are dropped. Rows with a null `lang` are still classified.
    """
    return language.filter_by_language(docs, language.train_language_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return exact_stream.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash connected component (Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 1.5x the corpus size using cyclic source weights 5, 2, 1, capped at two epochs.

    A row is emitted once per epoch with its original id. The null source sorts last.
    """
    return mixing.mix_corpus(
        docs, mixing.cyclic_weights((5, 2, 1)), scale=1.5, max_epochs=2
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with validated SentencePiece ids. Null text yields no tokens."""
    return pieces.with_token_ids(docs, PieceModel.load()).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = raw_docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            release_materialized(previous_docs)
    return docs
