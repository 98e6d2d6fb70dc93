"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are stored bit-sliced, with one bit per language in each slot, so a few lookups and a bitwise
AND find every language that contains an n-gram. A text's hits are counted per language and
corrected for the false positive rate implied by each filter's fill ratio. The language with the
highest coverage is predicted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.ngrams import (
    iter_distinct_ngrams,
    iter_hashed_ngrams,
    pack_keys,
    unpack_keys,
    tally,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import configure_session, materialize, release_materialized

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 4)

# With the default filter size, this caps the broadcast model at 64 MiB.
MAX_LANGUAGES = 512

# One odd multiplier per Bloom filter hash function.
_HASH_SEEDS = np.array([0x2545F491, 0xC2B2AE35, 0x27D4EB2F], np.uint32)

# Lookup table: row `m` holds the eight bits of bitmask `m`.
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters: bit `b` of `planes[p, slot]` belongs to language index `8 * p + b`.

    `own_coverage` is the fraction of each language's training n-grams that its filter contains,
    counting each n-gram once per distinct text.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    own_coverage: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Return each text's language and score, which is its coverage relative to `own_coverage`."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hits, totals = self._popcounts(texts)
        fp_rates = self.false_positive_rates
        coverage = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        coverage = coverage.clip(0, 1)
        has_letter = [any(map(str.isalpha, text or "")) for text in texts]
        best_indices = coverage.argmax(axis=1)
        labels = [
            self.languages[lang_idx] if is_classifiable else UNDETERMINED
            for lang_idx, is_classifiable in zip(best_indices, has_letter, strict=True)
        ]
        return (
            labels,
            np.minimum(coverage.max(axis=1) / self.own_coverage[best_indices], 1)
            * has_letter,
        )

    def _popcounts(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit count per filter and its total n-gram count."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros(len(texts))
        for text_indices, ngrams in iter_hashed_ngrams(texts, NGRAM_ORDERS):
            if not len(text_indices):
                continue
            rows = slice(text_indices.min(), text_indices.max() + 1)
            row_offsets = (text_indices - rows.start) << 8
            slots = _bloom_bit_positions(ngrams, self.planes.shape[1])
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(plane.take(slots))
                mask_counts = np.bincount(
                    row_offsets | masks, minlength=(rows.stop - rows.start) << 8
                )
                mask_counts = mask_counts.reshape(-1, 256)
                hits[rows, 8 * plane_idx : 8 * plane_idx + 8] += (
                    mask_counts @ _MASK_BITS
                )
            totals[rows] += mask_counts.sum(axis=1)
        return hits[:, : len(self.languages)], totals


def train_language_filters(
    docs: DataFrame,
    min_share: float = 1e-5,
    dominance_ratio: float = 8,
    filter_bits: int = 20,
) -> LanguageBloomFilters:
    """Train one Bloom filter per language on the full `text` of all rows with a non-null `lang`.

    An n-gram is counted once per distinct text of a language, so neither duplicate texts nor
    repetition within a text can outweigh the language's other n-grams.

    A filter includes the n-grams that each account for at least `min_share` of the language's
    counts, so it holds at most `1 / min_share`. It excludes those that are at least
    `dominance_ratio` times as frequent in another language, as they come from quotations and
    boilerplate. Each filter has `2 ** filter_bits` slots.
    """
    configure_session(docs.sparkSession)
    labelled_df = docs.select(col("lang").cast("string"), text_or_empty()).dropna()
    sizes_df = labelled_df.groupBy("lang").agg(F.sum(length("text")).alias("size"))
    top_languages = sizes_df.orderBy(desc("size"), "lang").take(MAX_LANGUAGES + 1)
    if len(top_languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")

    counts_df = labelled_df.distinct().mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts_df = materialize(
        counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    share = col("n") / col("total")
    frequent_df = lookup_join(counts_df, totals_df, ["lang"], "inner").filter(
        share >= min_share
    )
    is_typical = share * dominance_ratio > F.max(share).over(
        Window.partitionBy("ngram")
    )
    typical_df = frequent_df.withColumns(
        {"share": share, "is_typical": is_typical}
    ).filter("is_typical")

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**filter_bits, bool)
        bits[
            _bloom_bit_positions(
                ngrams["ngram"].to_numpy().astype(np.uint32), len(bits)
            )
        ] = True
        packed_bits = np.packbits(bits).tobytes()
        coverage = math.fsum(ngrams["share"].to_numpy())
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [packed_bits], "coverage": [coverage]}
        )

    schema = "lang string, bits binary, coverage double"
    filters_df = typical_df.groupBy("lang").applyInArrow(build_bloom_filter, schema)
    filters_by_lang = {row.lang: row for row in filters_df.collect()}
    release_materialized(counts_df)
    languages = [row.lang for row in top_languages if row.lang in filters_by_lang]
    planes = np.zeros((math.ceil(len(languages) / 8), 2**filter_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters_by_lang[language].bits, np.uint8))
        planes[lang_idx // 8] |= bits << lang_idx % 8
        fill_ratios[lang_idx] = bits.mean()
    own_coverage = np.array(
        [filters_by_lang[language].coverage for language in languages]
    )
    return LanguageBloomFilters(
        languages, planes, fill_ratios ** len(_HASH_SEEDS), own_coverage
    )


def with_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add or replace `lang_pred` and its `score` (0 to 1), predicted from the full `text` only.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no
    languages. Ties go to the language with the most training text.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows that `with_language` assigns to one of `languages` (default: all
    trained languages) with a score of at least `min_score`. Texts without letters are always dropped.
    """
    allowed_languages = [
        lang for lang in languages or filters.languages if lang != UNDETERMINED
    ]
    prediction = _predict_language(docs, filters)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageBloomFilters) -> Column:
    broadcast_filters = configure_session(docs.sparkSession).sparkContext.broadcast(
        filters
    )

    @arrow_udf("lang string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        labels, scores = broadcast_filters.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    return predict_language_udf(text_or_empty())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each language and n-gram."""
    lang_to_idx: dict[str, int] = {}

    def iter_keys() -> Iterator[np.ndarray]:
        for batch in batches:
            labels = batch["lang"].to_pylist()
            lang_indices = np.array(
                [lang_to_idx.setdefault(lang, len(lang_to_idx)) for lang in labels]
            )
            for text_indices, ngrams in iter_distinct_ngrams(
                batch["text"].to_pylist(), NGRAM_ORDERS
            ):
                yield pack_keys(lang_indices[text_indices], ngrams)

    for keys, counts in tally(iter_keys()):
        lang_indices, ngrams = unpack_keys(keys)
        labels = pa.array(list(lang_to_idx), pa.string()).take(lang_indices)
        yield pa.record_batch({"lang": labels, "ngram": ngrams, "n": counts})


def _bloom_bit_positions(ngrams: np.ndarray, num_slots: int) -> np.ndarray:
    """Return one row of slot indices per hash function. `num_slots` must be a power of two."""
    return (_HASH_SEEDS[:, None] * ngrams) >> (33 - num_slots.bit_length())
