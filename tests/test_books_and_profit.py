"""Monthly books, profit and clusters against plain loops. All sales are made up for the tests."""

import random
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import closing, profit

DOCUMENTS = ("raw_data string, created_at timestamp_ntz, purchase_timestamp timestamp_ntz, product_category string, "
             "discount_amount double, tax_amount double, shipping_cost double, final_total double")


def _next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


def test_late_sales_go_to_the_next_open_month(spark):
    rng = random.Random(4)
    start = datetime(2024, 11, 20)
    rows = []
    for i in range(120):
        sold = rng.choice([None, *[start + timedelta(days=rng.randrange(60), hours=rng.randrange(24))] * 9])
        arrived = (sold or start) + timedelta(hours=rng.choice([0, 5, 167, 168, 400, 2000]))
        sale = (sold, rng.choice(["toys", None]), 1.0, None, 2.0, rng.choice([None, float(i)]))
        rows += [(f"doc{i}", at, *sale) for at in [arrived, arrived + timedelta(days=rng.randrange(90))][:rng.randrange(1, 3)]]
    rows += [("edge1", datetime(2025, 1, 7, 23, 59), datetime(2024, 12, 31), "edge", None, None, None, 1.0),
             ("edge2", datetime(2025, 1, 8), datetime(2024, 12, 31), "edge", None, None, None, 1.0),
             ("no time", None, None, "toys", None, None, None, 9.0), ("no arrival", None, start, "toys", None, None, None, 9.0)]
    expected = {}
    for name in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == name]
        arrival = min((r[1] for r in mine if r[1]), default=mine[0][2])
        sold = mine[0][2] or arrival
        if sold is None:
            continue
        month = sold.date().replace(day=1)
        while datetime.combine(_next_month(month), datetime.min.time()) + timedelta(hours=168) <= arrival:
            month = _next_month(month)
        late, value = month > sold.date(), mine[0][7] or 0.0
        sums = expected.setdefault((month, mine[0][3]), np.zeros(7))
        sums += [1, mine[0][4] or 0, mine[0][5] or 0, mine[0][6] or 0, value, late, late * value]
    docs = spark.createDataFrame(rows, DOCUMENTS)

    def report(booked):
        return {tuple(r)[:2]: tuple(r)[2:] for r in closing.monthly_close(booked).collect()}

    assert report(closing.book_sales(docs)) == {key: tuple(sums) for key, sums in expected.items()}
    split = datetime(2025, 1, 20)
    first = closing.book_sales(docs.where(F.col("created_at") < F.lit(split)))
    both = first.union(closing.book_sales(docs.where(~F.coalesce(F.col("created_at") < F.lit(split), F.lit(False))), first))
    assert report(both) == report(closing.book_sales(docs))
    closed = {key: sums for key, sums in report(both).items() if key[0] < date(2025, 1, 1) and key[1] == "edge"}
    assert closed == {key: sums for key, sums in report(first).items() if key in closed} and closed


def test_profit_and_its_share_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(f"e{i}", f"c{rng.randrange(30)}", rng.choice(["toys", "new", None]), rng.choice([None, 10.0 * i]),
             rng.choice([None, 3.0]), rng.choice([None, 0.5])) for i in range(200)]
    sales = spark.createDataFrame(rows + rows[:50], "event_id string, customer_id string, product_category string, "
                                  "subtotal double, discount_amount double, return_probability double")
    won = spark.createDataFrame([("c1", "mail"), ("c2", "gone")], "customer_id string, channel string")
    profits = profit.customer_profits(
        sales, spark.createDataFrame([("toys", 0.2, 0.1)], "category_name string, margin_rate double, return_rate double"),
        won, spark.createDataFrame([("mail", 5000.0)], "channel_name string, cost_per_acquisition double"))
    expected = {f"c{i}": np.zeros(3) for i in range(30) if any(r[1] == f"c{i}" for r in rows)}
    for _, customer, category, subtotal, discount, returned in rows:
        net = (subtotal or 0) - (discount or 0)
        margin = net * (0.2 if category == "toys" else 0.4)
        expected[customer] += [net, margin, margin * (returned if returned is not None else 0.1 if category == "toys" else 0)]
    earned = {c: m - r - (5000 if c == "c1" else 0) for c, (_, m, r) in expected.items()}
    found = profit.with_profit_share(profit.in_ranges(profits.repartition(4))).collect()
    assert len(found) == len(expected)
    for row in found:
        customer = row["customer_id"]
        share = sum(p for p in earned.values() if p >= earned[customer] - 1e-9) / sum(earned.values())
        assert np.allclose([row["net_revenue"], row["margin"], row["expected_returns"]], expected[customer])
        assert np.allclose([row["profit"], row["profit_share"]], [earned[customer], share])
