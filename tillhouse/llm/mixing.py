"""Weighted source mixing with exact word counts, using only built-in Spark operations.

Documents get pseudorandom hash keys and are range-sorted by source and key. Distributed prefix
sums of their sizes then locate the cutoff of each source's word budget: all of its documents are
sampled once per full epoch, and those before the cutoff once more. The document at the cutoff is
truncated. No single task ever has to process a whole large source or a long list of sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import doc_key, first_words, text_or_empty, word_count
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import configure_session, materialize, release_materialized

# Maps a source's name and zero-based position (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightFunction:
    """Look up weights by source name. Sources with zero weight are excluded from the mix."""
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def get_weight(source: Column, _: Column) -> Column:
        names = lit(list(named_weights)).cast("array<string>")
        mapped_weight = try_element_at(
            map_from_arrays(names, lit(list(named_weights.values()))), source
        )
        fallback_weight = when(
            source.isNull(), weights.get(None, default_weight)
        ).otherwise(default_weight)
        return coalesce(mapped_weight, fallback_weight)

    return get_weight


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights to the sources in order, cycling through `pattern`."""
    return lambda _, position: get(
        lit(list(pattern)), (position % len(pattern)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    scale: float = 1,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with, per input row: `doc`, `doc_id`, `source`, its `size` in words,
    `source_size`, the source's `target`, and the words `taken` from the row across all epochs.

    A budget of `scale` times the total word count is split among the sources by weight. Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to
    the other sources. Each source's `taken` values sum to its rounded target. A null source is
    treated like any other, a null text has no words, and every row counts, including duplicates
    and rows with a null id. The plan is deterministic for a given `seed`.
    """
    configure_session(docs.sparkSession)
    doc_sizes_df = docs.select(
        doc_key(), _source_key(), word_count(text_or_empty()).alias("size")
    )
    doc_sizes_df = materialize(doc_sizes_df)
    targets_df = materialize(
        _compute_source_targets(doc_sizes_df, weights, scale, max_epochs)
    )

    sort_keys = ["source_key", xxhash64("doc", lit(seed)), "doc"]
    cumulative_df = with_running_totals(doc_sizes_df, sort_keys, reached=col("size"))
    release_materialized(doc_sizes_df)
    words_before = col("reached") - col("size") - col("source_start")
    budget = F.round("target").cast("bigint")
    words_taken = _allocated_words(
        budget, col("source_size"), words_before, col("size")
    )
    return lookup_join(cumulative_df, targets_df, ["source_key"], "inner").select(
        "doc",
        "doc.doc_id",
        "source_key.source",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
    )


def mix_corpus(
    docs: DataFrame,
    weights: WeightFunction,
    scale: float = 1,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, returning each row with all its columns once per epoch it is sampled in.

    At most one row per source is truncated, at a word boundary; its `n_chars` is updated if that
    column exists. Rows without words are dropped.
    """
    plan_df = plan_mix(docs, weights, scale, max_epochs, seed).filter(col("size") > 0)
    # Rows with the same id, text and source are indistinguishable, so they share one budget.
    join_keys = ["doc", "source_key"]
    budgets_df = plan_df.groupBy("doc", _source_key(), "size").agg(
        F.sum("taken").alias("budget"), F.sum("size").alias("all_words")
    )
    rows_df = docs.select(doc_key(), _source_key(), struct("*").alias("row"))
    rows_df = rows_df.join(budgets_df.filter(col("budget") > 0), join_keys)

    row, size = col("row"), col("size")
    duplicate_idx = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) - 1
    )
    words_taken = _allocated_words(
        col("budget"), col("all_words"), duplicate_idx * size, size
    )
    rows_df = rows_df.withColumn("taken", words_taken).filter(col("taken") > 0)
    epochs_df = rows_df.select(
        row, size, explode(sequence("taken", lit(1), -size)).alias("left")
    )

    truncated_text = first_words(row["text"], col("left"))
    truncated_row = row.withField("text", truncated_text)
    if "n_chars" in docs.columns:
        n_chars = length(truncated_text).cast(docs.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", n_chars)
    output_row = when(col("left") < size, truncated_row).otherwise(row)
    return epochs_df.select(inline(array(output_row)))


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: WeightFunction, scale: float, max_epochs: int
) -> DataFrame:
    """Return `source_size`, `target` and the word count of all preceding sources per `source_key`."""
    size = col("source_size")
    weight = col("weight")
    sources_df = doc_sizes_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = with_running_totals(
        sources_df, ["source_key"], number=lit(1), words=size
    )
    sources_df = sources_df.select(
        "source_key",
        size,
        (col("words") - size).alias("source_start"),
        (col("words_total") * float(scale)).alias("budget"),
        weights(col("source_key.source"), col("number") - 1)
        .cast("double")
        .alias("weight"),
    )

    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are
    # capped, each source gives a candidate words-per-weight rate; the true rate is the maximum.
    cap = size * max_epochs
    saturation_order = [try_divide(cap, weight), "source_key"]
    sources_df = with_running_totals(
        sources_df,
        saturation_order,
        filled=when(weight > 0, cap).otherwise(0),
        weighed=weight,
    )
    remaining_budget = col("budget") - (col("filled") - cap)
    words_per_weight = when(
        weight > 0, remaining_budget / (col("weighed_total") - col("weighed") + weight)
    )
    words_per_weight = coalesce(
        sources_df.agg(F.max(words_per_weight)).scalar(), lit(0.0)
    )
    target = least(cap.cast("double"), weight * words_per_weight)
    return sources_df.select("source_key", size, "source_start", target.alias("target"))


def _allocated_words(
    budget: Column, total_words: Column, words_before: Column, size: Column
) -> Column:
    """Return the words taken from a document when `budget` words are read cyclically from `total_words`."""
    full_epochs = call_function("div", budget, total_words)
    remainder = budget % total_words
    partial_epoch_words = least(size, greatest(remainder - words_before, lit(0)))
    return when(total_words > 0, full_epochs * size + partial_epoch_words).otherwise(0)


def _source_key() -> Column:
    """Return a non-null key for `source` that sorts by code point, with nulls last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "source_key"
    )
