"""Learned outputs: properties on held-out data, exact metrics on fixed predictions."""

import math
import os
from datetime import date, timedelta

import numpy as np
import pytest

from tillroll.operators import classifier, forecast, sentiment
from tillroll.plans import jobs


def test_forecast_follows_planted_trend(spark):
    rng = np.random.default_rng(7)
    start = date(2023, 1, 1)
    weekly = [0.0, -20.0, -10.0, 0.0, 15.0, 40.0, 25.0]
    rows = []
    for i in range(800):
        d = start + timedelta(days=i)
        rows.append((d, 500.0 + 0.8 * i + weekly[d.weekday()] + float(rng.normal(0, 10))))
    train = spark.createDataFrame(rows[:700], "purchase_date date, revenue double")
    got = forecast.forecast(train, "purchase_date", "revenue", periods=100).orderBy("forecast_date").collect()
    assert len(got) == 100
    assert got[0].forecast_date == rows[700][0]
    truth = [r[1] for r in rows[700:]]
    inside = sum(g.lower_bound <= t <= g.upper_bound for g, t in zip(got, truth))
    assert inside >= 85
    errors = [abs(g.predicted_revenue - t) for g, t in zip(got, truth)]
    assert sum(errors) / len(errors) < 25
    assert all(g.lower_bound <= g.predicted_revenue <= g.upper_bound for g in got)


def test_forecast_job_shape(spark, data_root):
    out = jobs.forecast_daily_revenue(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(out) == 300
    assert all(math.isfinite(r.predicted_revenue) and r.lower_bound <= r.predicted_revenue <= r.upper_bound
               for r in out)
    summary = jobs.forecast_summary(spark, os.path.join(data_root, "sf0.001")).first()
    assert summary.days == 300
    assert summary.total_predicted_revenue == pytest.approx(300 * summary.avg_predicted_revenue)


def test_segment_classifier_beats_majority(spark, data_root):
    scored = jobs.train_segment_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    assert scored
    accuracy = sum(r.actual_segment == r.predicted_segment for r in scored) / len(scored)
    counts = {}
    for r in scored:
        counts[r.actual_segment] = counts.get(r.actual_segment, 0) + 1
    assert accuracy > max(counts.values()) / len(scored)
    assert all(0.0 <= r.confidence <= 1.0 for r in scored)


def test_metrics_on_fixed_predictions(spark):
    rows = [("a", "x", "x"), ("b", "x", "y"), ("c", "y", "y"), ("d", "z", "y")]
    scored = spark.createDataFrame(rows, "customer_id string, actual_segment string, predicted_segment string")
    got = {r.label: r for r in classifier.classifier_metrics(scored).collect()}
    assert (got["x"].precision, got["x"].recall, got["x"].support) == (1.0, 0.5, 2)
    assert got["y"].precision == pytest.approx(1 / 3) and got["y"].recall == 1.0
    assert got["z"].precision is None and got["z"].recall == 0.0 and got["z"].f1 is None
    acc = classifier.prediction_accuracy(scored).first()
    assert (acc.scored, acc.accuracy_pct) == (4, 50.0)


def test_sentiment_beats_majority_and_ignores_case_and_accents(spark, data_root):
    reviews = jobs.loaded_reviews(spark, os.path.join(data_root, "sf0.01"))
    agree, majority = sentiment.holdout_agreement(reviews)
    assert agree > majority
    model = sentiment.train_sentiment(reviews)
    # Made-up review texts for this test.
    texts = [("r1", 5, "Great service, arrived fast"), ("r2", 5, "  GRÉAT SERVICE, ARRIVED FAST  ")]
    df = spark.createDataFrame(texts, "review_id string, rating bigint, review_text string")
    got = {r.review_id: (r.sentiment, r.score) for r in sentiment.apply_sentiment(model, df).collect()}
    assert got["r1"] == got["r2"]
    assert -1.0 <= got["r1"][1] <= 1.0


def test_category_forecast_covers_every_category(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = jobs.forecast_category_revenue(spark, root).collect()
    cats = {r.product_category for r in jobs.sales_fact(spark, root).where("purchase_date is not null")
            .select("product_category").distinct().collect() if r.product_category is not None}
    per = {}
    for r in out:
        per[r.product_category] = per.get(r.product_category, 0) + 1
        assert math.isfinite(r.predicted_revenue) and r.lower_bound <= r.predicted_revenue <= r.upper_bound
    assert set(per) == cats and set(per.values()) == {90}


def test_segments_are_predicted_for_labelled_customers_from_one_parse(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = jobs.predict_segments(spark, root)
    assert "raw_events" not in " ".join(found.inputFiles())
    features = {r["customer_id"]: r for r in jobs.customer_features(spark, root).collect()}
    rows = found.collect()
    assert rows and len({r["customer_id"] for r in rows}) == len(rows)
    assert all(features[r["customer_id"]]["customer_segment"] == r["actual_segment"] for r in rows)
    assert all(0 <= r["confidence"] <= 1 for r in rows)
    assert "raw_events" not in " ".join(jobs.trailing_history(spark, root).inputFiles())
