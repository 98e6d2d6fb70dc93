"""Training-data jobs. Each job reads full tables from a directory of Parquet tables.

`documents` has doc_id, text, lang and source; `labels` has doc_id and toxic; `embeddings` has
vec_id and embedding. See each operator for how it handles nulls, ties and duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, octet_length, sha2, size

from tillhouse.llm import (
    exact_stream,
    language,
    mixing,
    packing,
    pieces,
    sentence_spans,
    simhash,
    suffix_array,
    toxicity,
)
from tillhouse.llm.corpus import in_fold, read_table, table_path
from tillhouse.llm.permutation_index import PermutationIndex
from tillhouse.llm.piece_model import PieceModel
from tillhouse.session import get_scratch_dir


def sentence_span_dedup(
    spark: SparkSession, data_dir: str, span_sentences: int = 3
) -> DataFrame:
    """Return every document with sentence spans that duplicate an earlier span removed."""
    return sentence_spans.remove_repeated_spans(
        read_table(spark, data_dir), span_sentences
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by cosine for vectors whose id is a multiple of `query_every`."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % query_every == 0)
    return PermutationIndex.build(vectors_df).search(queries_df, k)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Tokenize every document, with SentencePiece parity and decode round-trip checks."""
    encoded_df = pieces.with_token_ids(
        read_table(spark, data_dir), PieceModel.load(model)
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on four of five folds."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(0, 5)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_classifier(toxicity.join_labels(docs, train_labels_df))
    scored_df = toxicity.with_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions_df = language.with_language(
        docs, language.train_language_filters(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report each document's bytes in long repeated substrings and a hash of the remaining text."""
    cleaned_df = suffix_array.remove_repeated_strings(
        read_table(spark, data_dir), min_bytes
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and the member that is kept.

    If `target` is set, state is persisted there and the next run processes only new files.
    """
    if target is None:
        groups_df = exact_stream.find_exact_duplicate_groups(
            spark, table_path(data_dir)
        )
    else:
        deduplicator = exact_stream.ExactDeduplicator(
            spark, table_path(data_dir), target
        )
        deduplicator.start().awaitTermination()
        groups_df = deduplicator.groups()
    digest = col("digest").alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (5, 2, 1),
    scale: float = 1.5,
    max_epochs: int = 2,
) -> DataFrame:
    """Return the number of words sampled from each document in a weighted mix of the sources."""
    docs = read_table(spark, data_dir)
    plan_df = mixing.plan_mix(docs, mixing.cyclic_weights(weights), scale, max_epochs)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sequence_length: int = 2048,
    model: str | None = None,
) -> DataFrame:
    """Write all documents as packed training sequences to a new directory, and return its rows."""
    tokenizer = PieceModel.load(model)
    id_bytes = 2 if max(len(tokenizer.pieces), sequence_length) <= 2**16 else 4
    layout = packing.PackingLayout(sequence_length, id_bytes)
    docs = read_table(spark, data_dir)
    return packing.write_packed(
        docs, tokenizer, target or get_scratch_dir(spark), layout
    )


def simhash_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words, max_distance
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
