"""Daily revenue forecasting.

Each series is fitted by least squares on a linear trend, day-of-week
effects and yearly Fourier terms; the prediction band is the fitted value
plus or minus the normal quantile of ``level`` times the residual standard
deviation, widened by the estimate's own uncertainty. One fit runs per series
in ``groupBy(keys).applyInPandas``: a series has one row per day, so a group
holds at most a few thousand rows however large the sales table is. The
fitted coefficients form a small table that is kept and reused to forecast.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package

YEAR_DAYS = 365.25
FOURIER_TERMS = 2


def fill_missing_days(series: DataFrame, ts: str, target: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The series with every day between its first and last date present;
    missing days get a target of 0."""
    bounds = series.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(ts))
    return (spine.join(series.select(*keys, ts, target), [*keys, ts], "left")
                 .select(*keys, ts, F.coalesce(F.col(target), F.lit(0.0)).alias(target)))


def _design(t: np.ndarray, weekday: np.ndarray, span_days: float) -> np.ndarray:
    cols = [np.ones_like(t), t / YEAR_DAYS]
    for d in range(1, 7):
        cols.append((weekday == d).astype(float))
    if span_days >= YEAR_DAYS:
        for k in range(1, FOURIER_TERMS + 1):
            angle = 2 * math.pi * k * t / YEAR_DAYS
            cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def _fit_one(pdf: pd.DataFrame, ts: str, target: str, keys: tuple[str, ...]) -> pd.DataFrame:
    pdf = pdf.sort_values(ts)
    days = pd.to_datetime(pdf[ts])
    origin = days.iloc[0]
    t = (days - origin).dt.days.to_numpy(dtype=float)
    span = float(t[-1]) if len(t) else 0.0
    x = _design(t, days.dt.weekday.to_numpy(), span)
    y = pdf[target].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    dof = max(len(y) - x.shape[1], 1)
    sigma = float(np.sqrt(np.sum(resid ** 2) / dof)) if len(y) else 0.0
    xtx_inv = np.linalg.pinv(x.T @ x) if len(y) else np.zeros((x.shape[1], x.shape[1]))
    row = {k: pdf[k].iloc[0] for k in keys}
    row.update(origin=origin.date(), last_date=days.iloc[-1].date(), span_days=span,
               coefficients=[float(c) for c in coef], xtx_inv=[float(v) for v in xtx_inv.ravel()],
               sigma=sigma, n=len(y))
    return pd.DataFrame([row])


def fit_forecast(series: DataFrame, ts: str, target: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fitted model table: one row of coefficients per series."""
    key_fields = [series.schema[k] for k in keys]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
                       + ["origin date", "last_date date", "span_days double",
                          "coefficients array<double>", "xtx_inv array<double>", "sigma double", "n bigint"])
    ship_package(series.sparkSession)
    filled = fill_missing_days(series, ts, target, keys)
    grouped = filled.groupBy(*keys) if keys else filled.groupBy(F.lit(1).alias("_series"))
    cols = [*keys, ts, target]
    return grouped.applyInPandas(lambda pdf: _fit_one(pdf[cols], ts, target, keys), schema)


def _predict_one(model: pd.Series, periods: int, z: float, keys: tuple[str, ...]) -> pd.DataFrame:
    origin = pd.Timestamp(model["origin"])
    first = pd.Timestamp(model["last_date"]) + pd.Timedelta(days=1)
    dates = pd.date_range(first, periods=periods, freq="D")
    t = (dates - origin).days.to_numpy(dtype=float)
    x = _design(t, dates.weekday.to_numpy(), float(model["span_days"]))
    coef = np.asarray(model["coefficients"], dtype=float)
    k = len(coef)
    cov = np.asarray(model["xtx_inv"], dtype=float).reshape(k, k)
    pred = x @ coef
    spread = float(model["sigma"]) * np.sqrt(1.0 + np.einsum("ij,jk,ik->i", x, cov, x))
    out = pd.DataFrame({"forecast_date": dates.date, "predicted_revenue": pred,
                        "lower_bound": pred - z * spread, "upper_bound": pred + z * spread})
    for key in keys:
        out.insert(0, key, model[key])
    return out


def forecast_from_model(model: DataFrame, periods: int, level: float = 0.95,
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """``periods`` days after each series' last date, with a ``level`` band."""
    ship_package(model.sparkSession)
    z = NormalDist().inv_cdf(0.5 + level / 2)
    key_fields = [model.schema[k] for k in keys]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
                       + ["forecast_date date", "predicted_revenue double", "lower_bound double",
                          "upper_bound double"])

    def predict(batches):
        for pdf in batches:
            for _, m in pdf.iterrows():
                yield _predict_one(m, periods, z, keys)

    return model.mapInPandas(predict, schema)


def forecast(series: DataFrame, ts: str, target: str, periods: int, keys: tuple[str, ...] = (),
             level: float = 0.95) -> DataFrame:
    """Fit and forecast in one call (see ``fit_forecast``)."""
    return forecast_from_model(fit_forecast(series, ts, target, keys), periods, level, keys)


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Number of forecast days, mean and total predicted revenue."""
    return forecasts.agg(F.count(F.lit(1)).alias("days"),
                         F.avg("predicted_revenue").alias("avg_predicted_revenue"),
                         F.sum("predicted_revenue").alias("total_predicted_revenue"))
