"""Tests for the ML models: exact rows and labels, holdout accuracy, and no data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_feeds
from tests.building import to_epoch_seconds, header, item, make_snapshot, write_feeds
from tests.comparison import (
    assert_rows_equal,
    sort_rows,
    run_query,
    collect_sorted_rows,
)
from tillhouse.learning import jobs, recommendations
from tillhouse.learning.segments import assign_segments
from tillhouse.models.sql import SILVER_CTES
from tillhouse.reports.sql import RFM_SCORES

CUT_OFF = datetime(2024, 4, 1)

CART_OUTCOMES_SQL = f"""
WITH {SILVER_CTES}
SELECT customer_id, cart_ts, EXISTS (
    FROM timeline p WHERE p.customer_id = c.customer_id AND event = 'purchase'
        AND ts BETWEEN cart_ts AND cart_ts + INTERVAL 1 HOUR)
FROM (SELECT customer_id, min(ts) AS cart_ts FROM timeline
    WHERE event = 'add_to_cart' AND date >= '2024-04-01' GROUP BY customer_id, date) c
"""
REPEAT_OUTCOMES_SQL = f"""
WITH {SILVER_CTES}
SELECT customer_id, count(*) FILTER (date < '2024-04-01') AS past,
    bool_or(date BETWEEN '2024-04-01' AND '2024-04-30')
FROM standing GROUP BY customer_id HAVING past > 0
"""
CANCELLATION_OUTCOMES_SQL = f"""
WITH {SILVER_CTES}
SELECT order_id, order_ts, status = 'cancelled' FROM latest_headers
WHERE status IS NOT NULL AND date >= '2024-04-01'
"""


@pytest.fixture(params=["awkward_dir", "empty_dir", "large_dir"])
def data_dir(request):
    """Return each dataset. Accuracy is measured only on the large one; the rest check the rows."""
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize(
    ("job", "statement", "least_area"),
    [
        pytest.param(jobs.predict_cart_conversion, CART_OUTCOMES_SQL, 0.6, id="cart"),
        pytest.param(
            jobs.predict_repeat_purchase, REPEAT_OUTCOMES_SQL, 0.68, id="repeat"
        ),
        pytest.param(
            jobs.predict_cancellation,
            CANCELLATION_OUTCOMES_SQL,
            0.64,
            id="cancellation",
        ),
    ],
)
def test_propensity_models_meet_min_auc_on_holdout(
    spark, data_dir, large_dir, job, statement, least_area
):
    result = collect_sorted_rows(job(spark, data_dir))
    assert [row[:3] for row in result] == sort_rows(run_query(data_dir, statement))
    labels = [row[2] for row in result]
    probabilities = [row[3] for row in result]
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == large_dir:
        assert compute_roc_auc(labels, probabilities) >= least_area
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_cart_conversion_has_no_label_leakage(spark, tmp_path):
    unique_events = [
        (str(n), *row[1:])
        for n, row in enumerate(generate_edge_case_feeds(2)["web_events"])
    ]
    events = [
        row for row in unique_events if row[1] and row[1].date() <= CUT_OFF.date()
    ]
    without_holdout_purchases = [
        row for row in events if row[1] < CUT_OFF or row[3] != "purchase"
    ]
    original, altered = (
        collect_sorted_rows(
            jobs.predict_cart_conversion(
                spark, write_feeds(tmp_path / name, web_events=rows)
            )
        )
        for name, rows in (("real", events), ("altered", without_holdout_purchases))
    )
    assert any(row[2] for row in original) and not any(row[2] for row in altered)
    assert [row[3] for row in original] == pytest.approx(
        [row[3] for row in altered], abs=1e-6
    )


@pytest.mark.parametrize(
    "job", [jobs.predict_repeat_purchase, jobs.predict_cancellation]
)
def test_order_models_have_no_label_leakage(spark, tmp_path, job):
    feed = [
        row | {"order_id": order_id}
        for order_id, row in enumerate(generate_edge_case_feeds(2)["opdb_feed"])
    ]
    cancelled_feed = [
        (
            row | {"status": "cancelled"}
            if row["source_table"] == "orders"
            and row["status"]
            and (row["order_timestamp"] or 0) >= to_epoch_seconds(CUT_OFF)
            else row
        )
        for row in feed
    ]
    original, altered = (
        collect_sorted_rows(job(spark, write_feeds(tmp_path / name, opdb_feed=rows)))
        for name, rows in (("real", feed), ("altered", cancelled_feed))
    )
    assert [row[2] for row in original] != [row[2] for row in altered]
    assert [row[3] for row in original] == pytest.approx(
        [row[3] for row in altered], abs=1e-6
    )


def test_segments_are_compact_and_model_can_be_reloaded(
    spark, data_dir, large_dir, tmp_path
):
    segments_df = jobs.customer_segments(spark, data_dir, str(tmp_path))
    result = collect_sorted_rows(segments_df)
    assert [row[:4] for row in result] == sort_rows(
        row[:4] for row in run_query(data_dir, RFM_SCORES)
    )
    assert {row[4] for row in result} <= set(range(5))
    if data_dir != large_dir:
        return

    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in result], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.38 * (features**2).sum()
    model_path = str(tmp_path / "models" / "customer_segments")
    assert_rows_equal(assign_segments(segments_df.drop("segment"), model_path), result)


def test_recommendations_are_unseen_complete_and_meet_min_hit_rate(
    spark, data_dir, large_dir
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    ranked_lists = defaultdict(list)
    for customer, sku, ts in run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT customer_id, sku, ts FROM timeline
        WHERE sku IS NOT NULL AND event IN ('add_to_cart', 'checkout_start', 'purchase')""",
    ):
        (train_skus if ts < CUT_OFF else holdout_skus)[customer].add(sku)
    known_skus = set().union(*train_skus.values())
    for customer, *entry in sorted(
        collect_sorted_rows(jobs.recommend_products(spark, data_dir))
    ):
        ranked_lists[customer].append(entry)

    assert set(ranked_lists) <= set(train_skus)
    recommended = {
        customer: {sku for _, sku, _ in ranked_lists[customer]}
        for customer in train_skus
    }
    for customer, seen_skus in train_skus.items():
        expected_count = min(10, len(known_skus - seen_skus))
        scores = [entry[2] for entry in ranked_lists[customer]]
        assert [entry[0] for entry in ranked_lists[customer]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(recommended[customer]) == expected_count
            and recommended[customer] <= known_skus - seen_skus
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    if data_dir == large_dir:
        eval_customers = [
            customer
            for customer, seen_skus in train_skus.items()
            if holdout_skus[customer] - seen_skus
        ]
        assert (
            np.mean(
                [
                    bool(recommended[customer] & holdout_skus[customer])
                    for customer in eval_customers
                ]
            )
            >= 0.12
        )
        assert len(set().union(*recommended.values())) >= len(known_skus) / 10


def test_recommendation_score_combines_cosine_similarity_and_popularity(
    spark, monkeypatch
):
    # Ordered by popularity. The best seller is not a nearest neighbour, and the nearest
    # neighbours are not popular.
    cosines = {"best": 0.9, "own": 1.0} | {f"p{n}": 0.99 + n / 1000 for n in range(8)}
    padding = [0.0] * (recommendations.DIMENSIONS - 2)
    vectors = [(sku, [x, (1 - x * x) ** 0.5, *padding]) for sku, x in cosines.items()]
    vectors = spark.createDataFrame(vectors, "sku string, vector array<double>")
    monkeypatch.setattr(recommendations, "learn_vectors", lambda *_: vectors)
    cart_events = [
        (sku, CUT_OFF, CUT_OFF.date(), f"has {sku}", "add_to_cart", sku, "mobile")
        for sku in [*cosines, "unseen"]
    ]
    columns = ["event_id", "ts", "date", "customer_id", "event", "sku", "device"]

    scores_by_customer = defaultdict(dict)
    for row in recommendations.generate_recommendations(
        spark.createDataFrame(cart_events, columns), 3
    ).collect():
        scores_by_customer[row.customer_id][row.sku] = row.score
    assert scores_by_customer["has own"] == pytest.approx(
        {"best": 2.9, "p0": 0.99 + 2 / 3, "p1": 1.491}
    )
    assert scores_by_customer["has unseen"] == pytest.approx(
        {"best": 2, "own": 1, "p0": 2 / 3}
    )


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, data_dir, large_dir):
    units = Counter()
    for sku, sale_date, quantity in run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT sku, date, quantity FROM sold
        WHERE status <> 'cancelled' AND quantity > 0 AND sku IS NOT NULL AND date IS NOT NULL""",
    ):
        units[sku, sale_date] += quantity
    forecast_days = [date(2024, 4, 17) + timedelta(days=offset) for offset in range(14)]
    skus = {sku for sku, sale_date in units if sale_date < forecast_days[0]}

    result = collect_sorted_rows(jobs.forecast_product_demand(spark, data_dir))
    assert [row[:3] for row in result] == sort_rows(
        (s, d, units[s, d]) for s in skus for d in forecast_days
    )
    assert all(0 <= row[3] < np.inf for row in result)
    if data_dir == large_dir:
        actual, forecast = (
            np.array([row[column] for row in result]) for column in (2, 3)
        )
        seasonal_naive = [
            units[s, d - timedelta(7 if d < forecast_days[7] else 14)]
            for s, d, _, _ in result
        ]
        baseline_sse = min((actual**2).sum(), ((actual - seasonal_naive) ** 2).sum())
        assert ((actual - forecast) ** 2).sum() <= 0.8 * baseline_sse


def test_categories_are_predicted_from_titles(spark, data_dir, large_dir):
    labels = run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT sku, nullif(category, 'unknown') FROM product_periods
        WHERE superseded IS NULL AND title IS NOT NULL""",
    )
    result = collect_sorted_rows(jobs.infer_product_category(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(labels)
    assert {row[2] for row in result} <= {
        label for _, label in labels if label is not None
    }
    if data_dir == large_dir:
        assert (
            np.mean(
                [
                    label == prediction
                    for _, label, prediction in result
                    if label is not None
                ]
            )
            >= 0.58
        )


def test_category_prediction_excludes_own_label(spark, tmp_path):
    target = [make_snapshot("A", "toys", "1", "03-01", title=" RED Lamp ")]
    lamps = [
        make_snapshot(sku, "lighting", "1", "03-01", title="blue lamp") for sku in "BC"
    ]
    tents = [make_snapshot(sku, "camping", "1", "03-01", title="tent") for sku in "DEF"]
    target_only_dir = write_feeds(tmp_path / "alone", catalog_snapshots=target)
    full_catalog_dir = write_feeds(
        tmp_path / "together", catalog_snapshots=target + lamps + tents
    )
    assert_rows_equal(
        jobs.infer_product_category(spark, target_only_dir), [("A", "toys", None)]
    )
    assert collect_sorted_rows(jobs.infer_product_category(spark, full_catalog_dir))[
        0
    ] == ("A", "toys", "lighting")


def test_substitutes_learned_from_views_co_occur_in_orders(
    spark, data_dir, large_dir, tmp_path
):
    result = sorted(
        collect_sorted_rows(jobs.product_embeddings(spark, data_dir, str(tmp_path)))
    )
    vectors = dict(
        spark.read.parquet(str(tmp_path / "models" / "product_vectors")).collect()
    )
    assert {row[0] for row in result} == set(vectors)
    for sku, _, substitute, similarity, _ in result:
        assert sku != substitute
        assert similarity == pytest.approx(
            np.dot(vectors[sku], vectors[substitute]), abs=1e-3
        )
    if data_dir == large_dir:
        skus = np.array(list(vectors))
        matrix = np.array(list(vectors.values()))
        nearest_skus = skus[
            np.argsort(2 * np.eye(len(skus)) - matrix @ matrix.T)[:, :5]
        ]
        exact_pairs = set(zip(skus.repeat(5), nearest_skus.ravel(), strict=True))
        assert len(exact_pairs & {(row[0], row[2]) for row in result}) >= 0.95 * len(
            exact_pairs
        )
        assert any(row[4] == 0 for row in result)
        # The model is not trained on orders, and fewer than 1% of all pairs share this many orders.
        query = f"""WITH {SILVER_CTES} SELECT a.sku, b.sku FROM items a JOIN items b USING (order_id)
            GROUP BY ALL HAVING count(DISTINCT order_id) >= 3"""
        co_purchased_pairs = set(run_query(data_dir, query))
        assert (
            np.mean(
                [
                    (row[0], row[2]) in co_purchased_pairs
                    for row in result
                    if row[1] == 1
                ]
            )
            >= 0.3
        )


def test_every_order_gets_a_finite_anomaly_score(spark, data_dir):
    result = jobs.unusual_orders(spark, data_dir).collect()
    order_ids = run_query(
        data_dir, f"WITH {SILVER_CTES} SELECT order_id FROM latest_headers"
    )
    assert sorted((row.order_id,) for row in result) == sorted(order_ids)
    assert all(0 <= row.score < np.inf for row in result)


def test_injected_anomalies_get_the_highest_scores(spark, tmp_path):
    order_lines = {n: (f"C{n % 8}", "A", 1 + n % 3, 20 + n % 5) for n in range(160)}
    order_lines |= {200 + n: ("wholesaler", "B", 50 + n, 20 + n % 5) for n in range(40)}
    order_lines |= {998: ("C1", "A", 60, 21), 999: ("C2", "A", 2, 1)}
    feed = []
    for order_id, (customer, sku, quantity, price) in order_lines.items():
        feed.append(
            header(order_id, customer, "03-02 10:00", "paid", "USD", quantity * price)
        )
        feed.append(item(order_id, sku, quantity, price))
    catalog = [make_snapshot(sku, "home", "10", "03-01") for sku in "AB"]
    data_dir = write_feeds(tmp_path, opdb_feed=feed, catalog_snapshots=catalog)
    top_anomalies = (
        jobs.unusual_orders(spark, data_dir).orderBy("score", ascending=False).take(2)
    )
    assert {row.order_id for row in top_anomalies} == {998, 999}
