"""Banding rules of the gold tables.

The first matching band wins and a NULL input takes the last ("otherwise")
label, so every row gets a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive age ranges; everything else, under 18 and NULL included, is '65+'.
AGE_GROUPS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"),
              (46, 55, "46-55"), (56, 65, "56-65")]


def age_group(age: Column) -> Column:
    out = None
    for lo, hi, label in AGE_GROUPS:
        cond = age.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise("65+")


def income_bracket(income: Column) -> Column:
    return (F.when(income < 30000, "Low Income")
             .when(income <= 60000, "Middle Income")
             .when(income <= 100000, "Upper Middle Income")
             .otherwise("High Income"))


def value_segment(avg_order_value: Column) -> Column:
    return (F.when(avg_order_value >= 100, "High Value")
             .when(avg_order_value >= 50, "Medium Value")
             .otherwise("Low Value"))


def engagement_level(days_since_last_purchase: Column) -> Column:
    return (F.when(days_since_last_purchase <= 30, "Highly Engaged")
             .when(days_since_last_purchase <= 90, "Moderately Engaged")
             .otherwise("At Risk"))


def loyalty_tier(total_orders: Column) -> Column:
    return (F.when(total_orders >= 5, "Loyal")
             .when(total_orders >= 2, "Repeat")
             .otherwise("New"))


def revenue_tier(final_total: Column) -> Column:
    return (F.when(final_total >= 200, "High Value")
             .when(final_total >= 100, "Medium Value")
             .otherwise("Standard Value"))


def high_value_order(final_total: Column) -> Column:
    return F.coalesce(final_total >= 100, F.lit(False))
