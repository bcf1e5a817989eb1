"""Reports over loaded product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_summary(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating rounded half up to two places.

    The rounding is done in whole numbers, so it sees the exact mean.
    """
    hundredths = F.expr("(200 * sum(rating) + count(rating)) div nullif(2 * count(rating), 0)")
    return reviews.agg(F.count(F.lit(1)).alias("review_count"),
                       (hundredths / 100).alias("avg_rating"))


def review_rating_by_category(reviews: DataFrame) -> DataFrame:
    """Per category as loaded: reviews, mean rating, share rated 1-2 and
    share from verified purchases."""
    n = F.count(F.lit(1))
    return reviews.groupBy("review_category").agg(
        n.alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        (F.count_if(F.col("rating").isin(1, 2)) / n).alias("low_share"),
        (F.count_if(F.col("verified_purchase")) / n).alias("verified_share"))
