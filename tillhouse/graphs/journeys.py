"""Transition graphs built from consecutive events within a customer session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    split,
    stack,
    when,
)

from tillhouse.functions.funnel import PAGE_VIEW, PURCHASE, FUNNEL_STAGES, is_event
from tillhouse.models.events import SESSION_GAP, filter_customer_events
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.linear import solve_fixed_point
from tillhouse.operators.sequence import with_next_row
from tillhouse.session import materialize


def count_transitions(
    events: DataFrame, stages: Sequence[str], state: Column
) -> DataFrame:
    """Count transitions from state `node` to `next_node` among events in the given `stages`.

    Each such event with a SKU yields one transition; `next_node` is null at the end of a session.
    """
    stage_events = (
        filter_customer_events(events)
        .filter(is_event(*stages) & col("sku").isNotNull())
        .select("customer_id", "ts", "event_id", state.alias("node"))
    )
    next_node = when(col("next.ts") < col("ts") + SESSION_GAP, col("next.node"))
    return (
        with_next_row(stage_events, "customer_id", ["ts", "event_id"], ["node"])
        .groupBy("node", next_node.alias("next_node"))
        .agg(count("*").alias("moves"))
    )


def count_adjacent_skus(events: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Count transitions (`moves`) between each `sku` and `other` SKU, in either direction."""
    transitions = count_transitions(events, stages, col("sku")).filter(
        col("node") != col("next_node")
    )
    symmetric_pairs = stack(lit(2), "node", "next_node", "next_node", "node").alias(
        "sku", "other"
    )
    return (
        transitions.select(symmetric_pairs, "moves")
        .groupBy("sku", "other")
        .agg(_total("moves"))
    )


def compute_pagerank(events: DataFrame, damping: float) -> DataFrame:
    """Compute each viewed SKU's PageRank over transitions between distinct product pages.

    Dangling nodes redistribute their score uniformly, as teleportation does. Both only scale
    the solution, so they are omitted from the iteration and the scores are normalised afterwards.
    """
    transitions = materialize(count_transitions(events, [PAGE_VIEW], col("sku")))
    is_outlink = col("node") != col("next_node")
    pages = transitions.groupBy("node").agg(_total("out_weight", where=is_outlink))
    edges = lookup_join(transitions.filter(is_outlink), pages, ["node"]).select(
        col("node").alias("source"),
        col("next_node").alias("target"),
        (col("moves") / col("out_weight") * damping).alias("weight"),
    )
    raw_scores = solve_fixed_point(pages.withColumn("base", lit(1.0)), edges)
    score = col("value") / raw_scores.agg(F.sum("value")).scalar()
    scored_pages = pages.join(raw_scores, "node")
    return scored_pages.select(
        col("node").alias("sku"), "out_weight", score.alias("score")
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase from each (stage, SKU) state.

    Transitions form a Markov chain with purchases and session exits as absorbing states.
    Self-loops only delay absorption, so they are excluded from the equations.
    """
    state = concat_ws(":", "event", "sku")
    transitions = materialize(
        count_transitions(events, list(FUNNEL_STAGES), state).filter(
            ~_is_purchase("node")
        )
    )
    is_state_change = ~col("node").eqNullSafe(col("next_node"))
    states = transitions.groupBy("node").agg(
        _total("all_moves"),
        _total("leaving", where=is_state_change),
        _total("buying", where=_is_purchase("next_node")),
    )
    edges = lookup_join(
        transitions.filter(is_state_change & ~_is_purchase("next_node")),
        states,
        ["node"],
    ).select(
        col("next_node").alias("source"),
        col("node").alias("target"),
        (col("moves") / col("leaving")).alias("weight"),
    )
    # The last event in a state always transitions out of it, so the denominator is never 0.
    one_step_probs = states.withColumn("base", col("buying") / col("leaving"))
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    state_parts = split("node", ":", 2)
    return states.join(solve_fixed_point(one_step_probs, edges), "node").select(
        state_parts[0].alias("event"),
        state_parts[1].alias("sku"),
        col("all_moves").alias("moves"),
        probability.alias("purchase_probability"),
    )


def _total(alias: str, where: Column | None = None) -> Column:
    transition_count = (
        col("moves") if where is None else when(where, col("moves")).otherwise(0)
    )
    return F.sum(transition_count).alias(alias)


def _is_purchase(state_col: str) -> Column:
    return col(state_col).startswith(f"{PURCHASE}:")
