"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed, and of every ``window`` neighbouring
hashes the least is chosen, the rightmost one among equals. Texts that share a
run of at least ``k + window - 1`` words then share a chosen hash. Positions
are kept with the hashes. A chosen hash is 40 bits of the run's hash above 24
bits that fall with its position, so the least number in a window is the
rightmost least hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

PLACES = (1 << 24) - 1


def with_fingerprint(df: DataFrame, text: str, into: str, k: int = 5, window: int = 16) -> DataFrame:
    """``df`` with the chosen hashes of ``text`` in the array column ``into``.

    Words are what stands between white space, in lower case. A text of fewer
    than ``k`` words is hashed as one run; without words it has no hashes.
    """
    words, runs = f"__{into}_words", f"__{into}_runs"

    def places(n: Column) -> Column:
        return F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))

    def run(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(words, i + j) for j in range(k)])
        return F.shiftleft(F.shiftright(hashed, 24), 24).bitwiseOR((PLACES - i % (PLACES + 1)).cast("bigint"))

    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    size = F.size(words)
    last = F.when(size == 0, -1).otherwise(F.greatest(size - k, F.lit(0)))
    least = F.array_distinct(F.transform(
        places(F.when(F.size(runs) == 0, -1).otherwise(F.greatest(F.size(runs) - window, F.lit(0)))),
        lambda i: F.array_min(F.array(*[F.get(runs, i + j) for j in range(window)])) if window == 1 else
        F.least(*[F.get(runs, i + j) for j in range(window)])))
    return df.withColumn(words, split).withColumn(runs, F.transform(places(last), run)) \
        .withColumn(into, least).drop(words, runs)


def likeness(one: str, other: str) -> Column:
    """Shared hashes as a share of all hashes of two fingerprints; 1 for two empty ones."""
    a, b = (F.transform(c, lambda chosen: F.shiftright(chosen, 24)) for c in (one, other))
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def as_text(fingerprint: str) -> Column:
    """The fingerprint as text: each chosen hash in hexadecimal digits, with the word at which its run begins."""
    return F.array_join(F.transform(fingerprint, lambda chosen: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(chosen, 24))), F.lit("@"),
        (PLACES - chosen.bitwiseAND(PLACES)).cast("string"))), " ")


def with_next(docs: DataFrame, order: str, columns: dict[str, str], rows_at_once: int = 2_000,
              most_ranges: int = 4_096) -> DataFrame:
    """``docs`` with columns of the next row in descending ``order``; the last row's next is the first.

    ``columns`` maps new names to the columns they are taken from. The rows
    are dealt into ranges of the order column, about ``rows_at_once`` in each,
    and each range also gets the first row of the one that follows, so no
    task needs more than its range. Rows without a value come last; equal
    values are ordered by a hash of the columns taken.
    """
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 63)))
    n = docs.select(order).count()
    ranges = max(1, min(most_ranges, n // rows_at_once))
    cuts = docs.select(place.alias("place")).agg(F.percentile_approx(
        "place", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges + 1000)).first()[0] or []
    cuts = sorted(set(cuts)) if ranges > 1 else []
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("__place"))) if cuts else F.lit(0)
    placed = docs.withColumn("__place", place).withColumn("__range", number)
    firsts = sorted((row["__range"], row["first"]) for row in
                    placed.groupBy("__range").agg(F.max("__place").alias("first")).collect())
    follows = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    again = docs.sparkSession.createDataFrame(follows, "__first bigint, __before int")
    dealt = placed.join(F.broadcast(again), F.col("__place") == F.col("__first"), "left") \
        .withColumn("__extra", F.explode(F.when(F.col("__before").isNull(), F.array(F.lit(False)))
                                         .otherwise(F.array(F.lit(False), F.lit(True))))) \
        .withColumn("__range", F.when(F.col("__extra"), F.col("__before")).otherwise(F.col("__range"))) \
        .drop("__first", "__before").repartition("__range")
    ahead = Window.partitionBy("__range").orderBy(
        "__extra", F.desc("__place"), F.xxhash64(*columns.values()))
    return dealt.select("*", *[F.lead(taken).over(ahead).alias(name) for name, taken in columns.items()]) \
        .where("NOT __extra").drop("__place", "__range", "__extra")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that takes its second half from the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(docs, "doc_id", {"next_text": "text"}).withColumn("n_chars", F.length("text").cast("bigint"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    both = near.withColumn("edited", edited)
    for text, into in (("text", "chosen"), ("edited", "edited_chosen"), ("next_text", "next_chosen")):
        both = with_fingerprint(both, text, into)
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("chosen").alias("fingerprint"),
        as_text("edited_chosen").alias("edited_fingerprint"), likeness("chosen", "edited_chosen").alias("near_edited"),
        likeness("chosen", "next_chosen").alias("near_next"))
