"""The churn model and recommendations on later data."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.functions.times import ntz
from tillroll.operators import churn, recommend
from tillroll.plans import jobs

CUTOFF = jobs.BEHAVIOUR_CUTOFF


@pytest.fixture(scope="module")
def large(spark, data_root, tmp_path_factory):
    """The sales of a folder with enough customers, and that folder."""
    root = os.path.join(data_root, "sf0.1")
    path = str(tmp_path_factory.mktemp("sales") / "fact")
    jobs.sales_fact(spark, root).write.parquet(path)
    return spark.read.parquet(path), root


def test_churn_is_ranked_and_nothing_later_is_seen(spark, large):
    sales, _ = large
    examples = churn.churn_examples(sales, CUTOFF)
    before = sales.where(F.col("purchase_timestamp") < ntz(CUTOFF))
    assert churn.behaviour(sales, CUTOFF).exceptAll(churn.behaviour(before, CUTOFF)).isEmpty()
    assert examples.where("churned").join(
        sales.where((F.col("purchase_timestamp") >= ntz(CUTOFF))
                    & (F.col("purchase_timestamp") < ntz(CUTOFF + timedelta(days=90)))), "customer_id", "left_semi").isEmpty()
    rows = churn.score_churn(churn.fit_churn(examples), examples).where("held_out").collect()
    gone = [r["churn_probability"] for r in rows if r["churned"]]
    stayed = [r["churn_probability"] for r in rows if not r["churned"]]
    right = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
    assert len(rows) > 400 and right >= 0.65 * len(gone) * len(stayed)


def test_recommendations_beat_the_best_sellers(spark, large):
    sales, root = large
    pairs = {(r[0], r[1]) for r in sales.where((F.col("purchase_timestamp") < ntz(CUTOFF)) & F.col("product_id").isNotNull())
             .select("customer_id", "product_id").distinct().collect()}
    later = {(r[0], r[1]) for r in sales.where(F.col("purchase_timestamp") >= ntz(CUTOFF))
             .select("customer_id", "product_id").distinct().collect()} - pairs
    baskets, sellers = {}, {}
    for customer, product in pairs:
        baskets.setdefault(customer, set()).add(product)
        sellers[product] = sellers.get(product, 0) + 1
    ranked = sorted(sellers, key=lambda p: (-sellers[p], p))
    plain = sum((c, p) in later for c, had in baskets.items() for p in [p for p in ranked if p not in had][:10])
    rows = jobs.recommend_products(spark, root).collect()
    lists = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        lists.setdefault(r["customer_id"], []).append(r)
    assert lists.keys() == baskets.keys()
    for customer, found in lists.items():
        assert [r["position"] for r in found] == list(range(1, 11))
        assert len({r["product_id"] for r in found} - baskets[customer]) == 10
        assert all(a["score"] >= b["score"] for a, b in zip(found, found[1:]))
    assert sum((r["customer_id"], r["product_id"]) in later for r in rows) > plain


def test_a_customer_who_bought_nearly_everything(spark):
    bought = spark.createDataFrame([(0, p) for p in range(30)] + [(c, (c * 7 + i) % 33) for c in range(1, 9) for i in range(4)],
                                   "customer int, product int").distinct()
    products = {r[0] for r in bought.select("product").distinct().collect()}
    found = recommend.recommend(recommend.fit_factors(bought), bought).collect()
    assert {r["product"] for r in found if r["customer"] == 0} == products - set(range(30))
    assert sum(r["customer"] == 1 for r in found) == 10
