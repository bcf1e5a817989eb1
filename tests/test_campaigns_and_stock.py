"""Attribution, profile history, stock and replayed repairs against plain loops. All events are made up for the tests."""

import json
import random
from datetime import datetime, timedelta

from tillroll.operators import bronze, history, marketing, stock

START = datetime(2025, 1, 1)
NOW = datetime(2026, 1, 1)


def test_each_sale_goes_to_the_latest_touch(spark):
    rng = random.Random(1)
    hours = [0, 1, 5, 719, 720, 721, 900, 1439, 1440, 2000]
    touches = [(f"c{rng.randrange(3)}", START + timedelta(hours=rng.choice(hours)), f"e{rng.randrange(4)}", f"doc{i}",
                rng.choice(["mail", "web"]), f"k{i % 4}", rng.choice([None, "click", "unsubscribe"])) for i in range(40)]
    sales = [(f"c{rng.randrange(4)}", START + timedelta(hours=rng.choice(hours) + 720 * rng.randrange(2)), 1.5 * i)
             for i in range(60)] + [("c1", None, 5.0), ("c1", START, None)]
    touch_rows = spark.createDataFrame(touches, "customer_id string, touched_at timestamp_ntz, event_id string, "
                                       "raw_data string, channel string, campaign_id string, action string")
    sale_rows = spark.createDataFrame(sales, "customer_id string, purchase_timestamp timestamp_ntz, final_total double")

    def credit(customer, time):
        before = [t for t in touches if t[0] == customer and t[6] != "unsubscribe"
                  and time - timedelta(hours=720) <= t[1] <= time]
        return max(before, key=lambda t: t[1:4])[4:6] if before else (None, None)

    expected = sorted(((c, t, v or 0, *credit(c, t)) for c, t, v in sales if t), key=str)
    credited = marketing.credit_sales(sale_rows, touch_rows).fillna({"final_total": 0}).collect()
    assert sorted(map(tuple, credited), key=str) == expected

    first = {c: min(t for k, t, *_ in expected if k == c) for c, *_ in expected}
    report = marketing.campaign_attribution(sale_rows, touch_rows, spark.createDataFrame(
        [("mail", 2.5)], "channel_name string, cost_per_acquisition double")).collect()
    assert len(report) == len({t[4:6] for t in touches})
    for row in report:
        key = (row["channel"], row["campaign_id"])
        mine, seen = [s for s in expected if s[3:] == key], [t for t in touches if t[4:6] == key]
        new = len({s[0] for s in mine if s[1] == first[s[0]]})
        assert tuple(row)[2:8] == (len(seen), len({t[0] for t in seen}), sum(t[6] == "unsubscribe" for t in seen),
                                   len(mine), sum(s[2] for s in mine), new)
        assert row["acquisition_cost"] == (2.5 * new if key[0] == "mail" else None)


def test_history_is_the_same_for_any_batches(spark):
    rng = random.Random(2)
    rows = [(f"c{rng.randrange(3)}", START + timedelta(days=rng.randrange(90)), f"e{rng.randrange(9)}",
             rng.choice(["premium", None]), "NY", None, "1", "a", "b") for _ in range(80)] + [("c0", None, "e1", *"xxxxxx")]
    schema = "customer_id string, last_profile_update timestamp_ntz, event_id string, " + \
        ", ".join(f"{c} string" for c in history.TRACKED)
    best = {}
    for row in rows:
        if row[1]:
            rank = tuple((v is not None, v or "") for v in row[2:])
            best[row[:2]] = max(best.get(row[:2], (rank, row[3:])), (rank, row[3:]), key=lambda x: x[0])
    expected = []
    for customer in sorted({c for c, _ in best}):
        runs = []
        for time, values in sorted((t, v[1]) for (c, t), v in best.items() if c == customer):
            if runs and runs[-1][1] == values:
                runs[-1][2] += 1
            else:
                runs.append([time, values, 1])
        for i, (time, values, n) in enumerate(runs):
            until = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.append((customer, time, until, until is None, *values, n))
    for batches in (1, 4):
        rng.shuffle(rows)
        stored = None
        for i in range(batches):
            stored = history.merge_instants(stored, spark.createDataFrame(rows[i::batches], schema))
        found = history.customer_history(stored).orderBy("customer_id", "valid_from").collect()
        assert [tuple(r) for r in found] == expected


def test_stock_counts_a_sale_once(spark):
    def day(n):
        return START + timedelta(days=n)

    counts = spark.createDataFrame([("w", "p", day(1), 90), ("w", "p", day(5), 50), ("w", "p", day(5), 40), ("w", "p", day(99), 1),
                                    ("w", "q", day(2), 3), ("v", "p", day(2), 7)],
                                   "warehouse_id string, product_id string, counted_at timestamp_ntz, counted_units bigint")
    sold = [("a", "w", "p", day(5), 1), ("b", "w", "p", day(6), 4), ("b", "w", "p", day(6), 4), ("c", "w", "p", day(39), 28),
            ("d", "w", "p", day(41), 5), ("e", "w", "q", day(39), 14), ("f", "w", "q", day(39), None), ("g", "u", "p", day(39), 1)]
    purchases = spark.createDataFrame(
        sold, "event_id string, warehouse_id string, product_id string, purchase_timestamp timestamp_ntz, quantity bigint")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in stock.stock_cover(counts, purchases, day(40)).collect()}
    assert found == {("w", "p"): (day(5), 40, 8, 1.0, 8.0), ("w", "q"): (day(2), 3, -11, 0.5, 0.0), ("v", "p"): (day(2), 7, 7, 0.0, None)}
