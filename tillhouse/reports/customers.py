"""Customer reports: daily counts, lifetime spend, RFM scores, retention and activity.

`orders` is the output of `models.orders.valid_customer_orders`, with USD totals added by
`with_usd_total`.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    stack,
    struct,
    to_date,
    when,
)

from tillhouse.functions.money import ratio, sum_usd
from tillhouse.functions.time import truncate_to_week
from tillhouse.models.dimensions import CUSTOMER_SCD
from tillhouse.models.events import filter_customer_events
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import USD_TOTAL_TYPE
from tillhouse.session import materialize

ACTIVITY_WINDOWS = (1, 7, 28)
RFM_LEVELS = 5


def daily_customer_counts(
    changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count end-of-day customers per country and status, and those who entered that state that day.

    Each transition emits +1 for the new state and -1 for the old one, and the daily count is their
    running sum. The cost scales with the number of changes, not with customers times days.
    """
    state_columns = ["country", "status"]
    baseline_date = start_date - timedelta(days=1)
    dated_changes = changes.filter(to_date("op_ts") <= end_date)
    dated_changes = dated_changes.withColumn(
        "date", greatest(to_date("op_ts"), lit(baseline_date))
    )

    previous_state = lag("state").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    transitions = (
        CUSTOMER_SCD.latest(dated_changes, "op_ts", "date")
        .withColumn("state", struct(*state_columns))
        .withColumn("previous", previous_state)
        .filter(~col("state").eqNullSafe(col("previous")))
    )
    deltas = stack(lit(2), "state", lit(1), "previous", lit(-1)).alias("state", "step")
    daily_deltas = (
        transitions.select("date", deltas)
        .filter(col("state").isNotNull())
        .groupBy("date", *(col("state")[name].alias(name) for name in state_columns))
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("entered"))
    )
    running_window = Window.partitionBy(*state_columns).orderBy("date")
    return (
        fill_missing_days(daily_deltas, state_columns, start_date, end_date)
        .select(
            "date",
            *state_columns,
            F.sum("net").over(running_window).alias("customers"),
            "entered",
        )
        .filter((col("date") >= start_date) & (col("customers") > 0))
    )


def summary(changes: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the current state, lifetime spend and web activity of each customer in any feed."""
    current_state = CUSTOMER_SCD.latest(changes, "op_ts").drop("valid_from")
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("total_amount_usd").alias("spend_usd"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    event_stats = (
        events.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count("*").alias("events"), F.max("ts").alias("last_seen_ts"))
    )
    combined = current_state.join(order_stats, "customer_id", "full").join(
        event_stats, "customer_id", "full"
    )
    return combined.fillna(0, ["orders", "spend_usd", "events"])


def buyer_profiles(orders: DataFrame, today: date) -> DataFrame:
    """Return each buyer's days since last order, order count and total spend."""
    return orders.groupBy("customer_id").agg(
        datediff(lit(today), F.max("order_ts")).alias("recency_days"),
        count("*").alias("orders"),
        sum_usd("total_amount_usd").alias("spend_usd"),
    )


def with_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5, by the share of buyers ranked lower.

    Equal values get equal scores. Exact quintile thresholds are computed from the distinct
    values; these (at most fifteen) thresholds are then applied without a sort or a join.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend_usd"),
    }
    profiles = materialize(profiles)
    metric_values = array(*(metric.cast(USD_TOTAL_TYPE) for metric in metrics.values()))
    frequencies = profiles.select(posexplode(metric_values).alias("measure", "value"))
    frequencies = frequencies.groupBy("measure", "value").count()
    cumulative_counts = with_running_totals(
        frequencies, ["measure", "value"], reached=col("count")
    )

    # Every buyer appears once per metric, so each preceding metric offsets the running total by
    # exactly the buyer count.
    buyer_count = _integer_divide(col("reached_total"), lit(len(metrics)))
    buyers_below = col("reached") - col("count") - col("measure") * buyer_count
    score = (1 + _integer_divide(buyers_below * RFM_LEVELS, buyer_count)).alias("score")
    thresholds = (
        cumulative_counts.groupBy("measure", score)
        .agg(F.min("value").alias("value"))
        .collect()
    )

    for metric_index, (name, metric) in enumerate(metrics.items()):
        score_expr = lit(1)
        for threshold in sorted(
            row for row in thresholds if row.measure == metric_index
        ):
            score_expr = when(metric >= threshold.value, threshold.score).otherwise(
                score_expr
            )
        profiles = profiles.withColumn(name, score_expr)
    return profiles


def weekly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase cohort week and week offset."""
    buyer_weeks = orders.groupBy(
        "customer_id", truncate_to_week("order_ts").alias("week")
    ).agg(F.sum("total_amount_usd").alias("usd"))
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    cohort_weeks = (
        buyer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_number)
        .agg(count("*").alias("buyers"), sum_usd("usd").alias("revenue_usd"))
    )
    running_window = Window.partitionBy("cohort_week").orderBy("week_number")
    return cohort_weeks.withColumn(
        "cohort_size", first("buyers").over(running_window)
    ).select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "buyers",
        ratio("buyers", "cohort_size").alias("retention"),
        "revenue_usd",
        F.sum("revenue_usd").over(running_window).alias("cumulative_usd"),
    )


def rolling_active_customers(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact distinct active customer counts over trailing 1, 7 and 28-day windows.

    Each customer is counted once, via their latest active day, which spans the days until their
    next one. Active days are pre-aggregated by span, so only the small aggregate is exploded.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    span_counts = (
        filter_customer_events(events)
        .select("customer_id", to_date("ts").alias("day"))
        .filter(col("day") <= end_date)
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(customer_window), "day"), lit(max_window_days)
            ).alias("span"),
            lag("day").over(customer_window).isNull().alias("is_first"),
        )
        .groupBy("day", "span", "is_first")
        .count()
    )

    def count_customers_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    age = col("age")
    daily_counts = (
        span_counts.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            *(
                count_customers_if(age < n).alias(f"active_{n}d")
                for n in ACTIVITY_WINDOWS
            ),
            count_customers_if(col("is_first") & (age == 0)).alias("first_seen"),
        )
    )
    return (
        fill_missing_days(daily_counts, [], start_date, end_date)
        .filter(col("date").between(start_date, end_date))
        .withColumn("stickiness", ratio("active_1d", f"active_{max_window_days}d"))
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
