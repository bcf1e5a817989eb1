"""Review sentiment with a model learned from ratings.

Text is normalised first (accents removed, lower case, surrounding spaces
trimmed), so these never change a result. The default model is TF-IDF over
word unigrams and bigrams with multinomial logistic regression, trained on
labels from ratings: 1-2 negative, 3 neutral, 4-5 positive. The score is the
probability of positive minus that of negative, in [-1, 1].
"""

from __future__ import annotations

import unicodedata

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.classifier import split_holdout

LABELS = ["negative", "neutral", "positive"]


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters (built from Unicode
    decompositions of U+00C0 to U+024F and U+1E00 to U+1EFF)."""
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def normalise_text(text: Column) -> Column:
    """Lower case, accents removed, surrounding spaces trimmed."""
    plain = F.translate(F.coalesce(text, F.lit("")), _ACCENTED, _PLAIN)
    return F.trim(F.lower(F.regexp_replace(plain, r"\p{M}+", "")))


def rating_label(rating: Column) -> Column:
    return (F.when(rating.isin(1, 2), 0.0).when(rating == 3, 1.0).when(rating.isin(4, 5), 2.0))


def _prepare(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_text", normalise_text(F.col("review_text")))


def train_sentiment(reviews: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fits the default sentiment model on rated reviews."""
    rows = _prepare(reviews).withColumn("_label", rating_label(F.col("rating"))) \
                            .where(F.col("_label").isNotNull())
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^a-z0-9']+", minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=1),
        LogisticRegression(featuresCol="_tfidf", labelCol="_label", family="multinomial",
                           regParam=0.02, elasticNetParam=0.0, maxIter=40,
                           probabilityCol="_probability", predictionCol="_prediction",
                           rawPredictionCol="_raw"),
    ]
    return Pipeline(stages=stages).fit(rows)


def apply_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id``, ``sentiment`` and ``score`` per distinct review id."""
    distinct = reviews.dropDuplicates(["review_id"])
    scored = model.transform(_prepare(distinct))
    p = vector_to_array("_probability")
    labels = F.array(*[F.lit(x) for x in LABELS])
    return scored.select(
        "review_id",
        F.element_at(labels, F.col("_prediction").cast("int") + 1).alias("sentiment"),
        (p[2] - p[0]).alias("score"))


def review_sentiment(reviews: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Sentiment per review; trains the default model when none is given."""
    model = model or train_sentiment(reviews)
    return apply_sentiment(model, reviews)


def holdout_agreement(reviews: DataFrame, fraction: float = 0.2, seed: int = 42) -> tuple[float, float]:
    """(agreement with the rating label, share of the most common label) on
    a hashed holdout of review ids, for a model trained on the rest."""
    labelled = reviews.where(rating_label(F.col("rating")).isNotNull()).dropDuplicates(["review_id"])
    train, test = split_holdout(labelled, fraction, seed, key="review_id")
    scored = apply_sentiment(train_sentiment(train), test).join(
        test.select("review_id", rating_label(F.col("rating")).alias("_label")), "review_id")
    truth = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("_label").cast("int") + 1)
    row = scored.agg(F.avg((F.col("sentiment") == truth).cast("double")).alias("agree"),
                     F.count(F.lit(1)).alias("n")).first()
    top = scored.groupBy("_label").count().orderBy(F.col("count").desc()).first()
    return float(row.agree or 0.0), (top["count"] / row.n) if row.n else 0.0
