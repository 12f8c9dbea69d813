"""Evaluate ML models on held-out orders and check for data leakage."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from orderloom.learning.complaints import review_complaint_topics
from orderloom.learning.forecast import forecast_series, gmv_forecast
from orderloom.learning.outcomes import (
    delivery_days_model,
    late_delivery_model,
    low_review_model,
)
from orderloom.learning.zones import delivery_zones
from orderloom.models.layers import ModelGraph
from orderloom.session import create_small_df
from orderloom.warehouse import open_models
from tests.builders import write_raw_tables
from tests.comparison import assert_rows_equal, query_definition

SPLIT_DATE = datetime(2024, 7, 1)


def read_orders(folder):
    return pd.DataFrame(query_definition("fct_orders", folder)).set_index("order_id")


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("model", "least"), [(late_delivery_model, 0.65), (low_review_model, 0.75)]
)
def test_holdout_risk_scores_meet_min_auc_and_are_calibrated(
    spark, sample, model, least
):
    scored = pd.DataFrame(
        model(spark, sample).collect(), columns=["order_id", "label", "risk"]
    ).dropna()
    labels = scored.label.astype(bool)
    assert len(scored) >= 500
    assert compute_roc_auc(labels, scored.risk) >= least
    assert scored.risk.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_delivery_days_model_beats_median_baseline(spark, sample):
    orders = read_orders(sample)
    train_orders = orders[
        orders.is_delivered
        & (orders.days_to_deliver >= 0)
        & (orders.purchased_at < SPLIT_DATE)
    ]
    scored = delivery_days_model(spark, sample).dropna().toPandas()
    baseline_mae = (
        (scored.actual_days - train_orders.days_to_deliver.median()).abs().mean()
    )
    assert (
        scored.actual_days - scored.predicted_days
    ).abs().mean() <= 0.95 * baseline_mae


@pytest.mark.parametrize(
    "model", [late_delivery_model, delivery_days_model, low_review_model]
)
def test_all_holdout_orders_are_scored_without_label_leakage(spark, odd, model):
    models = open_models(spark, odd)
    orders = read_orders(odd)
    holdout_ids = list(orders.index[orders.purchased_at >= SPLIT_DATE])
    if model is low_review_model:
        masked_tables = {
            "stg_order_reviews": models.table("stg_order_reviews").where(
                ~col("order_id").isin(holdout_ids)
            )
        }
    else:
        outcome_columns = ("order_status", "approved_at", "shipped_at", "delivered_at")
        masked_columns = {
            name: when(~col("order_id").isin(holdout_ids), col(name))
            for name in outcome_columns
        }
        masked_tables = {
            "stg_orders": models.table("stg_orders").withColumns(masked_columns)
        }
    predictions, masked_predictions = (
        {row[0]: row[2] for row in model(spark, graph).collect()}
        for graph in (models, ModelGraph(models.raw, masked_tables))
    )
    assert sorted(predictions) == sorted(holdout_ids)
    assert all(
        0 <= value <= (180 if model is delivery_days_model else 1)
        for value in predictions.values()
    )
    assert masked_predictions == pytest.approx(predictions, abs=1e-7)


@pytest.mark.parametrize(
    "model", [late_delivery_model, delivery_days_model, low_review_model]
)
def test_model_handles_constant_training_features(spark, tmp_path, model):
    order_dates = {
        "order_purchase_timestamp": "2024-01-01",
        "order_estimated_delivery_date": "2024-01-05",
    }
    delivered_order = order_dates | {"order_status": "delivered"}
    orders = [
        delivered_order
        | {"order_id": f"o{n}", "order_delivered_customer_date": f"2024-01-0{n}"}
        for n in (2, 5, 9)
    ]
    folder = write_raw_tables(
        tmp_path,
        raw_orders=[
            *orders,
            {"order_id": "new", "order_purchase_timestamp": "2024-07-01"},
        ],
        raw_order_reviews=[
            {"review_id": f"r{n}", "order_id": f"o{n}", "review_score": str(n)}
            for n in (2, 5)
        ],
    )
    [(order_id, label, prediction)] = model(spark, folder).collect()
    assert (order_id, label) == ("new", None) and 0 <= prediction <= 8


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    start = date(2024, 10, 1)

    def true_value(offset):
        return (1000 + offset) * (
            0.5 if (start + timedelta(offset)).weekday() > 4 else 1.2
        )

    def forecast(future_rows):
        rows = [
            (start + timedelta(offset), true_value(offset)) for offset in range(-500, 0)
        ] + future_rows
        return sorted(
            forecast_series(
                create_small_df(spark, rows, "day date, value double"), start, 28
            ).collect()
        )

    baseline = forecast([])
    with_future = forecast([(start, 1e9), (start + timedelta(40), 1e9), (None, 1e9)])
    assert [row.forecast for row in baseline] == pytest.approx(
        [true_value(offset) for offset in range(28)], rel=0.02
    )
    assert [row.forecast for row in with_future] == pytest.approx(
        [row.forecast for row in baseline]
    )
    assert [row.value for row in with_future] == [1e9] + [0.0] * 27


def test_forecast_is_robust_to_outliers(spark):
    start = date(2024, 10, 1)
    outliers = {-30: 1e9, -90: float("inf"), -150: float("nan"), -200: -1e9}
    rows = [
        (start + timedelta(offset), outliers.get(offset, 1000.0))
        for offset in range(-500, 0)
    ]
    forecasts = forecast_series(
        create_small_df(spark, rows, "day date, value double"), start, 28
    ).collect()
    assert sum(row.forecast for row in forecasts) == pytest.approx(28 * 1000, rel=0.1)


def test_four_week_gmv_forecast_is_within_20_percent(spark, test_data):
    forecasts = gmv_forecast(spark, str(test_data / "sf0.1")).toPandas()
    assert len(forecasts) == 28
    assert forecasts.forecast_gmv.sum() == pytest.approx(
        forecasts.actual_gmv.sum(), rel=0.2
    )


def test_zone_clusters_are_compact_and_converged(spark, sample):
    locations = (
        delivery_zones(spark, sample)
        .toPandas()
        .merge(pd.DataFrame(query_definition("zip_locations", sample)))
    )
    points = locations[["lat", "lng"]].to_numpy()
    centroids = locations[["centre_lat", "centre_lng"]].to_numpy()
    weights = locations.order_count.to_numpy()
    distances = np.linalg.norm(points - centroids, axis=1)
    assert set(locations.zone) == set(range(1, 9))
    for members in locations.groupby("zone").indices.values():
        centroid = centroids[members[0]]
        assert (
            np.linalg.norm(
                np.average(points[members], axis=0, weights=weights[members]) - centroid
            )
            <= 0.05
        )
        assert (distances <= np.linalg.norm(points - centroid, axis=1) + 0.05).all()
    distances_to_mean = np.linalg.norm(
        points - np.average(points, axis=0, weights=weights), axis=1
    )
    assert weights @ distances**2 <= 0.2 * weights @ distances_to_mean**2


@pytest.mark.parametrize("locations", [1, 3, 8, 9])
def test_zones_are_empty_only_with_too_few_distinct_locations(
    spark, tmp_path, locations
):
    prefixes = range(2 * locations)
    folder = write_raw_tables(
        tmp_path,
        raw_orders=[
            {"order_id": f"o{n}", "customer_id": f"c{n if n in prefixes else 0}"}
            for n in range(5000)
        ],
        raw_customers=[
            {"customer_id": f"c{n}", "customer_zip_code_prefix": str(n)}
            for n in prefixes
        ],
        raw_geolocation=[
            {
                "geolocation_zip_code_prefix": str(n),
                "geolocation_lat": str(80 / 5 ** (n // 2)),
                "geolocation_lng": "0",
            }
            for n in prefixes
        ],
    )
    zones = [row.zone for row in delivery_zones(spark, folder).collect()]
    assert (len(zones), len(set(zones))) == (len(prefixes), min(locations, 8))


def test_complaint_topics_distinguish_sellers(spark, tmp_path):
    # The review comments are synthetic.
    rng = random.Random(1)
    filler_words = "the my was it order".split()
    terms_by_seller = {
        "slow": "late waiting weeks courier tracking delayed".split(),
        "careless": "broken cracked dented scratched smashed rachado".split(),
        "good": "great lovely perfect quick thanks happy".split(),
    }
    reviews, items = [], []
    for i, seller in enumerate(["slow", "careless", "good", "good"] * 40):
        comment = (
            " ".join(
                rng.sample(terms_by_seller[seller], 4) + rng.sample(filler_words, 3)
            ).capitalize()
            + "!"
        )
        review_fields = {
            "review_score": "5" if seller == "good" else "1",
            "review_comment_message": comment,
        }
        reviews.append({"review_id": f"r{i}", "order_id": f"o{i}", **review_fields})
        items += [
            {
                "order_id": f"o{i}",
                "order_item_id": n,
                "product_id": "p",
                "seller_id": seller,
            }
            for n in "12"
        ]
    reviews.append(
        {
            "review_id": "vague",
            "order_id": "o2",
            "review_score": "2",
            "review_comment_title": "It was",
        }
    )
    folder = write_raw_tables(
        tmp_path, raw_order_reviews=reviews, raw_order_items=items
    )
    actual = [
        (seller, terms and sorted(terms.split(", ")), complaint_count, share)
        for seller, _, terms, complaint_count, _, share in review_complaint_topics(
            spark, folder, topics=2
        ).collect()
    ]
    expected = [
        (seller, sorted(terms_by_seller[seller]), 40, 1.0)
        for seller in ("slow", "careless")
    ]
    assert_rows_equal(actual, [*expected, ("good", None, 1, 1.0)])


def test_least_informative_term_in_large_vocabulary_still_yields_a_topic(
    spark, tmp_path
):
    # The review comments are synthetic.
    long_comment = " ".join(
        "".join(letters) for letters in product("abcdefghijklm", repeat=4)
    )
    comments = (
        [("wordy", "1", long_comment)] * 4
        + [("terse", "1", "zzz")] * 2
        + [("good", "5", "fine")] * 60
    )
    reviews = [
        {
            "review_id": f"r{i}",
            "order_id": order_id,
            "review_score": score,
            "review_comment_message": text,
        }
        for i, (order_id, score, text) in enumerate(comments)
    ]
    items = [{"order_id": "terse", "product_id": "p", "seller_id": "s"}]
    folder = write_raw_tables(
        tmp_path, raw_order_reviews=reviews, raw_order_items=items
    )
    (result,) = review_complaint_topics(spark, folder, topics=2).collect()
    assert (
        len(long_comment.split()) > 20_000
        and result.topic is not None
        and result.complaint_count == 2
    )
