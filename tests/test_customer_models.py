"""Elasticity, affinity and lifetime value against direct calculations. All sales are made up for the tests."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd

from tillroll.operators import affinity, elasticity, lifetime

SALES = ("purchase_date date, product_category string, product_id string, customer_segment string, quantity bigint, "
         "unit_price double, discount_amount double")


def test_elasticity_equals_a_direct_fit(spark):
    rng = np.random.default_rng(8)
    rows = []
    for product in range(12):
        for month in range(12):
            if rng.random() < 0.7:
                price = float(np.exp(rng.normal(2, 0.3)))
                units = int(np.exp(6 + 0.1 * month + product / 5 - 1.5 * np.log(price) + rng.normal(0, 0.1))) + 1
                rows.append((date(2024, month + 1, 5), "toys", f"p{product}", "premium", units, price, [None, 0.5][month % 2]))
    rows += [(date(2024, 1, 1), "toys", "once", "premium", 3, 2.0, None), (date(2024, 1, 1), "few", "p", "regular", 3, 2.0, None),
             (date(2024, 2, 1), "few", "p", "regular", 4, 2.5, 0.0), (None, "toys", "p1", "premium", 9, 1.0, None), rows[0],
             (date(2024, 2, 1), "toys", "p1", None, 9, 1.0, None), (date(2024, 2, 1), "toys", "free", "regular", 9, 1.0, 9.0)]
    found = {r["product_category"]: r for r in elasticity.price_elasticity(
        elasticity.panel_months(spark.createDataFrame(rows, SALES)), least=50).collect()}

    data = pd.DataFrame(sorted(set(r for r in rows if r[1] == "toys" and r[2].startswith("p") and r[0] and r[3]), key=str),
                        columns=["d", "c", "p", "s", "q", "u", "x"])
    y = np.log(data.q)
    x = np.log((data.u * data.q - data.x.fillna(0)) / data.q)
    design = np.column_stack([x, pd.get_dummies(data.p), pd.get_dummies(data.d)[sorted(set(data.d))[1:]]]).astype(float)
    fit, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    variance = ((y - design @ fit) ** 2).sum() / (len(y) - rank) * np.linalg.pinv(design.T @ design)[0, 0]
    assert found["toys"]["observations"] == len(data)
    assert np.allclose([found["toys"]["elasticity"], found["toys"]["standard_error"]], [fit[0], variance ** 0.5])
    assert abs(fit[0] + 1.5) < 0.2
    assert tuple(found["few"]) == ("few", 2, None, None)


def test_affinity_equals_counting(spark):
    rng = np.random.default_rng(9)
    baskets = {f"c{i}": {f"p{p}" for p in range(7) if rng.random() < 0.25 + p / 14} for i in range(60)}
    rows = [(c, p) for c, basket in baskets.items() for p in basket] * 2 + [("c1", None)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in affinity.product_affinity(
        spark.createDataFrame(rows, "customer_id string, product_id string")).collect()}
    full = [b for b in baskets.values() if b]

    def holding(items):
        return sum(set(items) <= basket for basket in full)

    expected = {}
    for size in range(2, 8):
        for items in combinations(sorted({p for b in full for p in b}), size):
            if (n := holding(items)) >= 5:
                for product in items:
                    rest = [p for p in items if p != product]
                    share = n / holding(rest)
                    expected[",".join(rest), product] = (n, share, share / (holding([product]) / len(full)))
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(np.allclose(found[k], expected[k]) for k in found)


def test_purchase_model_recovers_its_parameters(spark):
    rng, cutoff, rows = np.random.default_rng(10), date(2025, 1, 1), []
    true = lifetime.PurchaseModel(rate=1.0, scale=30.0, stop=1.0, stay=6.0)
    for i in range(4000):
        rate, chance = rng.gamma(true.rate) / true.scale, rng.beta(true.stop, true.stay)
        age, at = int(rng.integers(200, 900)), 0.0
        days = {0}
        while rng.random() > chance and (at := at + rng.exponential(1 / rate)) < age:
            days.add(int(at))
        rows += [(f"c{i}", cutoff - timedelta(days=age - day), 10.0) for day in days]
    rows += [("unset", date(1970, 1, 1), 5.0), ("late", cutoff, 5.0), ("none", None, 5.0)]
    histories = lifetime.purchase_histories(
        spark.createDataFrame(rows, "customer_id string, purchase_date date, final_total double"), cutoff).cache()
    model = lifetime.fit_purchases(histories)
    assert abs(model.rate / model.scale * true.scale / true.rate - 1) < 0.25
    assert abs(model.stop / (model.stop + model.stay) - 1 / 7) < 0.05
    found = lifetime.predict_value(histories, model).toPandas()
    assert len(found) == 4000 and found.active_probability.between(0, 1).all() and (found.expected_days >= 0).all()
    for _, group in found.groupby(["repeat_days", "age_days"]):
        assert group.sort_values("recency_days").active_probability.is_monotonic_increasing
