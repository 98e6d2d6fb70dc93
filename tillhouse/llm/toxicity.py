"""Toxicity classifier: logistic regression on character n-grams scaled by their naive Bayes
log-count ratios (Wang and Manning, 2012).

Counting and fitting are both distributed and use all distinct labelled texts. Only the weights of
a bounded number of n-grams are collected to the driver.
"""

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, log, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.ngrams import (
    count_distinct,
    iter_distinct_ngrams,
    iter_hashed_ngrams,
    pack_keys,
    unpack_keys,
    tally,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import configure_session, materialize, release_materialized

NGRAM_SIZES = (4, 5, 6)

# Broadcast up to this many labels to avoid shuffling the texts.
MAX_BROADCAST_LABELS = 2_000_000

# A lookup table on this many leading hash bits filters out most n-grams before the binary search.
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the sorted hashes in `ngrams`; `weights` include the log-count ratios."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        text_indices, feature_indices = _extract_features(texts, self.ngrams)
        logits = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def join_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Return `text` and a binary `label` for each row whose `doc_id` has a non-null label.

    Non-zero labels map to 1. An ID with conflicting labels also gets 1.
    """
    doc_labels = labels.select(
        "doc_id", (col(label).cast("int") != 0).cast("int").alias("label")
    )
    doc_labels = materialize(
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    if doc_labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = broadcast(doc_labels)
    texts = docs.select("doc_id", text_or_empty())
    return lookup_join(texts, doc_labels, ["doc_id"], "inner").select("text", "label")


def train_classifier(
    examples: DataFrame,
    max_features: int = 2**16,
    min_g_statistic: float = 12,
    min_log_ratio: float = 1,
    inverse_reg_strength: float = 0.3,
) -> ToxicityModel:
    """Fit a model on `text` and `label` rows, as returned by `join_labels`.

    Examples are deduplicated on text and label, so duplicates bias neither feature selection nor
    the fit.

    Each n-gram is counted once per text. It is selected as a feature if its absolute log-count
    ratio is at least `min_log_ratio` and its G statistic is at least `min_g_statistic` and in the
    top `max_features`. Other n-grams would only add noise that grows with text length: rare ones
    pass the ratio threshold by chance, and in a large corpus common ones pass the G-test despite a
    tiny effect size. The fit uses balanced class weights.

    If no features are selected, e.g. when a class has no examples, the model predicts the smoothed
    positive rate for every text.
    """
    configure_session(examples.sparkSession)
    examples = materialize(examples.select(text_or_empty(), "label").distinct())
    class_counts = dict(examples.groupBy("label").count().collect())
    positives = class_counts.get(1, 0)
    negatives = class_counts.get(0, 0)

    ratios = _log_count_ratios(examples, positives, negatives)
    selected = ratios.filter(
        (F.abs("ratio") >= min_log_ratio) & (col("evidence") >= min_g_statistic)
    )
    selected = selected.orderBy(desc("evidence"), "ngram").limit(max_features)
    selected = selected.toArrow().sort_by("ngram")
    ngrams = selected["ngram"].to_numpy().astype(np.uint32)
    scales = selected["ratio"].to_numpy()
    if not len(ngrams):
        release_materialized(examples)
        return ToxicityModel(
            ngrams, scales, math.log((positives + 0.5) / (negatives + 1))
        )

    train_df = materialize(_build_feature_vectors(examples, ngrams, scales))
    release_materialized(examples)
    class_weight = when(col("label") == 1, negatives / positives).otherwise(1.0)
    # Standardising the features would undo the log-count ratio scaling.
    regression = LogisticRegression(weightCol="weight", standardization=False, tol=1e-4)
    regression.setRegParam(1 / (inverse_reg_strength * 2 * negatives))
    lr_model = regression.fit(train_df.withColumn("weight", class_weight))
    release_materialized(train_df)
    if lr_model.summary.totalIterations >= regression.getMaxIter():
        warnings.warn(
            "The toxicity fit stopped at its limit of iterations.", stacklevel=2
        )
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * scales, lr_model.intercept
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` (0 to 1, based only on the row's full `text`) and `predicted` (0 or 1).

    Texts that are null, empty or contain no known n-grams get the intercept-only score.
    """
    broadcast_model = configure_session(docs.sparkSession).sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.predict(texts.to_pylist()), pa.float64())

    score = predict_toxicity(text_or_empty())
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _log_count_ratios(examples: DataFrame, positives: int, negatives: int) -> DataFrame:
    """Compute each n-gram's positive-to-negative log-count `ratio` and G statistic (`evidence`)."""
    counts = examples.mapInArrow(
        _count_document_frequencies, "label bigint, ngram bigint, n bigint"
    )
    counts = counts.groupBy("ngram").agg(
        F.sum(col("label") * col("n")).alias("positive"), F.sum("n").alias("texts")
    )
    pos_freq = col("positive")
    doc_freq = col("texts")
    neg_freq = doc_freq - pos_freq
    total = positives + negatives
    prior = (positives + 0.5) / (total + 1)

    # Smoothing by the class priors keeps the log ratio of rare n-grams near zero.
    ratio = log((pos_freq + prior) / prior) - log((neg_freq + 1 - prior) / (1 - prior))
    cells = [pos_freq, neg_freq, positives - pos_freq, negatives - neg_freq]
    marginals = [doc_freq, total - doc_freq, lit(positives), lit(negatives)]
    log_likelihood_ratio = sum(map(_x_log_x, [*cells, lit(total)])) - sum(
        map(_x_log_x, marginals)
    )
    return counts.select(
        "ngram", ratio.alias("ratio"), (2 * log_likelihood_ratio).alias("evidence")
    )


def _x_log_x(count: Column) -> Column:
    return when(count > 0, count * log(count)).otherwise(0.0)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each n-gram, per label."""

    def iter_keys() -> Iterator[np.ndarray]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for text_indices, ngrams in iter_distinct_ngrams(
                batch["text"].to_pylist(), NGRAM_SIZES
            ):
                yield pack_keys(labels[text_indices], ngrams)

    for keys, counts in tally(iter_keys()):
        labels, ngrams = unpack_keys(keys)
        yield pa.record_batch({"label": labels, "ngram": ngrams, "n": counts})


def _extract_features(
    texts: Sequence[str | None], vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for the n-grams in `vocab`."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocab >> (32 - _PREFILTER_BITS)] = True
    key_chunks = [np.empty(0, np.int64)]
    for text_indices, ngrams in iter_hashed_ngrams(texts, NGRAM_SIZES):
        candidates = np.flatnonzero(prefilter.take(ngrams >> (32 - _PREFILTER_BITS)))
        key_chunks.append(
            count_distinct(pack_keys(text_indices[candidates], ngrams[candidates]))[0]
        )
    text_indices, ngrams = unpack_keys(count_distinct(np.concatenate(key_chunks))[0])
    feature_indices = np.searchsorted(vocab, ngrams.astype(np.uint32)).clip(
        max=len(vocab) - 1
    )
    in_vocab = vocab[feature_indices] == ngrams
    return text_indices[in_vocab], feature_indices[in_vocab]


def _build_feature_vectors(
    examples: DataFrame, ngrams: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """Return `label` and sparse `features` with the log-count ratios of each text's known n-grams."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, features = _extract_features(
                batch["text"].to_pylist(), ngrams
            )
            rows = np.split(
                features, np.searchsorted(text_indices, np.arange(1, len(batch)))
            )
            vectors = [
                {
                    "type": 0,
                    "size": len(ngrams),
                    "indices": row.tolist(),
                    "values": scales[row],
                }
                for row in rows
            ]
            features = pa.array(vectors, vector_type)
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorise, schema)
