"""Substring deduplication using a sliding window of sentences (Raffel et al., 2020).

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and the
sentences in every occurrence after the first are removed. Duplicate detection shuffles only hashes;
the texts are shuffled once, to join them with the sentence positions to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import WHITESPACE, select_keyed_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, release_materialized

# A sentence ends at a line break, a CJK terminator, or ASCII terminators followed by whitespace. It
# includes closing quotes and surrounding whitespace, so concatenating sentences restores the text.
SENTENCE_PATTERN = r"""(?sx) (?=.) \s*+
    (?: [^.!?。！？\n]++ | [.!?]++ (?! ["')\]]*+ (?:\s|\z) ) )*+
    (?: [.!?。！？]++ ["')\]]*+ )?+ \s*+"""


def remove_repeated_spans(
    docs: DataFrame, span_sentences: int = 3, long_span_bytes: int = 200
) -> DataFrame:
    """Remove duplicate sentence spans from the corpus, keeping the first occurrence of each.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_sentences`, `n_removed`
    and `removed_sentences` (zero-based positions).

    A span is `span_sentences` consecutive sentences, or fewer if they total at least
    `long_span_bytes`, so passages of a few long sentences are also detected. Spans are compared
    by a 64-bit hash of their sentences, ignoring surrounding whitespace.

    Occurrences are ordered by document id (nulls first), then by position; duplicates within a
    document are also removed. Rows with the same id and text are treated as one document and get
    the same result. Null text is treated as empty and has no sentences.
    """
    parsed = select_keyed_texts(docs).select(
        "doc", _split_sentences().alias("sentences")
    )
    spans = materialize(_hash_spans(parsed, span_sentences, long_span_bytes))
    removals = materialize(_collect_removed_positions(_find_duplicate_spans(spans)))
    release_materialized(spans)

    removed_positions = coalesce("removed", array().cast("array<int>")).alias("removed")
    joined = lookup_join(select_keyed_texts(docs), removals, ["doc"])
    joined = joined.select(
        "doc.doc_id", _split_sentences().alias("sentences"), removed_positions
    )
    retained_positions = array_except(
        transform("sentences", lambda _, pos: pos), "removed"
    )
    return joined.select(
        "doc_id",
        array_join(
            transform(retained_positions, lambda pos: get("sentences", pos)), ""
        ).alias("text"),
        size("sentences").alias("n_sentences"),
        size("removed").alias("n_removed"),
        col("removed").alias("removed_sentences"),
    )


def _split_sentences() -> Column:
    return regexp_extract_all("text", lit(SENTENCE_PATTERN), 0)


def _hash_spans(
    parsed: DataFrame, span_sentences: int, long_span_bytes: int
) -> DataFrame:
    """Return one row per span with `doc`, `span_hash`, `start` and `length`."""

    def build_spans(sentences: Column, length: int) -> Column:
        def build_span(_: Column, start: Column) -> Column:
            window = [get(sentences, start + offset) for offset in range(length)]
            # The sum is null if the span extends past the end of the text.
            span_bytes = sum(map(octet_length, window))
            return when(
                span_bytes >= (1 if length == span_sentences else long_span_bytes),
                struct(
                    xxhash64(*window).alias("span_hash"),
                    start.alias("start"),
                    lit(length).alias("length"),
                ),
            )

        return array_compact(transform(sentences, build_span))

    def build_all_spans(sentences: Column) -> Column:
        return concat(
            *(build_spans(sentences, length + 1) for length in range(span_sentences))
        )

    # Pass the sentences as a lambda argument so that they are parsed once, not once per reference.
    trimmed = transform("sentences", lambda sentence: btrim(sentence, lit(WHITESPACE)))
    return parsed.select(
        "doc", inline(flatten(transform(array(trimmed), build_all_spans)))
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return every occurrence of a span except the first. To handle skew, frequent spans are
    partially aggregated within each task, and the join back can be split across tasks.
    """
    location = struct("doc", "start")
    span_stats = spans.groupBy("span_hash").agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    repeated = span_stats.filter(col("n") > 1).drop("n")
    return lookup_join(spans, repeated, ["span_hash"], "inner").filter(
        location != col("first")
    )


def _collect_removed_positions(spans: DataFrame) -> DataFrame:
    position = explode(sequence("start", col("start") + col("length") - 1))
    positions = spans.select("doc", position.alias("position"))
    return positions.groupBy("doc").agg(
        sort_array(collect_set("position")).alias("removed")
    )
