"""Price elasticity by least squares with fixed effects, from sums that add up across tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PANEL = ["product_category", "product_id", "customer_segment"]


def panel_months(sales: DataFrame) -> DataFrame:
    """``log_units`` and ``log_price`` per panel (category, product, segment) and month, for panels with several months.

    The price is what was paid per unit after discounts. Sales that are equal
    in every column count once.
    """
    usable = sales.where("quantity > 0 AND unit_price > 0").dropna(subset=["purchase_date", *PANEL]).distinct()
    paid = F.col("unit_price") * F.col("quantity") - F.coalesce("discount_amount", F.lit(0.0))
    months = usable.groupBy(*PANEL, F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum(paid).alias("paid")).where("paid > 0")
    several = F.count(F.lit(1)).over(Window.partitionBy(*PANEL)) > 1
    return months.withColumn("_several", several).where("_several").select(
        *PANEL, "month", F.log(F.col("units").cast("double")).alias("log_units"),
        F.log(F.col("paid") / F.col("units")).alias("log_price"))


def _solve(rows: pd.DataFrame, least: int) -> tuple[float | None, float | None]:
    """Elasticity and its standard error from one category's sums per pair of months."""
    months = sorted(set(rows["month"]))
    place = {month: i + 2 for i, month in enumerate(months)}
    size = len(months) + 2  # units, price, then the months
    total = np.zeros((size, size))
    for month, other, weight, units, price in rows[["month", "other", "weight", "units", "price"]].itertuples(index=False):
        if other is None:
            total[0, place[month]] += units
            total[1, place[month]] += price
            total[place[month], place[month]] += weight
        else:
            total[place[month], place[other]] += weight
    own = rows[rows["other"].isna()]
    total[0, 0], total[0, 1], total[1, 1] = (own[c].sum() for c in ("units2", "both", "price2"))
    n, panels = int(own["n"].sum()), own["panels"].sum()
    if n < least:
        return None, None
    cross, effects = total[:2, 2:], total[2:, 2:]
    inverse = np.linalg.pinv(effects, rcond=1e-10, hermitian=True)
    rank = np.linalg.matrix_rank(effects, tol=1e-8 * max(1.0, effects.max()), hermitian=True)
    left = np.array([[total[0, 0], total[0, 1]], [total[0, 1], total[1, 1]]]) - cross @ inverse @ cross.T
    free = n - round(panels) - rank - 1
    if left[1, 1] <= 1e-9 * max(total[1, 1], 1e-9) or free <= 0:
        return None, None
    slope = left[0, 1] / left[1, 1]
    return float(slope), float(np.sqrt(max(left[0, 0] - slope * left[0, 1], 0) / free / left[1, 1]))


def price_elasticity(months: DataFrame, least: int = 100) -> DataFrame:
    """Per category: observations, the coefficient of log price in a fit of log units, and its standard error.

    The fit has a constant for each panel and each month. Panels are many, so
    their constants are taken out by subtracting panel means; months are few,
    so theirs are solved for. What the solution needs are sums over panels for
    each pair of months, and those are all that a category's task receives.
    Both numbers are NULL with fewer than ``least`` observations, or if the
    data don't determine them.
    """
    panel = Window.partitionBy(*PANEL)
    centred = months.withColumn("size", F.count(F.lit(1)).over(panel)) \
        .withColumn("y", F.col("log_units") - F.avg("log_units").over(panel)) \
        .withColumn("x", F.col("log_price") - F.avg("log_price").over(panel))
    # A month's constant, less its panel's mean, is 1 - 1/size in its own month and -1/size in the panel's others.
    own = centred.groupBy("product_category", "month").agg(
        F.lit(None).cast("date").alias("other"), F.sum(1 - 1 / F.col("size")).alias("weight"), F.sum("y").alias("units"),
        F.sum("x").alias("price"), F.sum(F.col("y") ** 2).alias("units2"), F.sum(F.col("x") * F.col("y")).alias("both"),
        F.sum(F.col("x") ** 2).alias("price2"), F.count(F.lit(1)).alias("n"), F.sum(1 / F.col("size")).alias("panels"))
    held = F.collect_list("month").over(panel)  # a panel has one row for each month
    pairs = centred.withColumn("held", held).withColumn("other", F.explode(F.array_remove("held", F.col("month")))) \
        .groupBy("product_category", "month", "other").agg((-F.sum(1 / F.col("size"))).alias("weight"))
    sums = own.unionByName(pairs, allowMissingColumns=True)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(other=rows["other"].astype(object).where(rows["other"].notna(), None))
        slope, error = _solve(rows, least)
        return pd.DataFrame({"product_category": [rows["product_category"].iloc[0]], "observations": [int(rows["n"].sum())],
                             "elasticity": pd.Series([slope], dtype=float), "standard_error": pd.Series([error], dtype=float)})

    fitted = sums.groupBy("product_category").applyInPandas(
        fit, "product_category string, observations bigint, elasticity double, standard_error double")
    return fitted.select("product_category", "observations",
                         *[F.nanvl(c, F.lit(None)).alias(c) for c in ("elasticity", "standard_error")])
