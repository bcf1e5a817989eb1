"""Values at the edge of what is accepted. All rows here are made up for the tests."""

import json
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tillroll.functions.payload import Field, PathReader, parse_object, text_at
from tillroll.operators import assign, audit, classifier, config, reviews, sales, sentiment
from tillroll.streaming import refresh as stream_refresh


def test_only_whole_json_objects_parse(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} xx', '{"a":1}] xx', '{"a":1}} xx', '{"a":1} {"b":2}', "[1]", '{"a":', None, '{"a":1},"b":2',
             '{"a":1},"end":1} junk', '{"a":1},2', '{"a":1}, 5] junk']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r["i"] for r in rows.where(parse_object(F.col("t")).isNotNull()).collect()}
    assert found == {0, 1}


def test_numbers_are_read_only_from_numbers(spark):
    values = ["2", '"2"', "2.5", '"2.5"', '"5d"', '"NaN"', '"1e3"', "null", '"2.0"', "1e10", '" 7 "', "1e-1",
              "99999999999999999999"]
    rows = spark.createDataFrame([(i, f'{{"n":{v}}}') for i, v in enumerate(values)], "i int, t string")
    fields = [Field("whole", "$.n", "bigint"), Field("real", "$.n", "double")]
    reader = PathReader(fields)
    read = reader.generate(rows.select("i", parse_object(F.col("t")).alias("doc")), "doc", keep=["i"])
    got = read.select("i", *[reader.value(f).alias(f.name) for f in fields],
                      reader.any_unreadable(fields[:1]).alias("bad")).orderBy("i").collect()
    assert [r["whole"] for r in got] == [
        2, 2, None, None, None, None, 1000, None, 2, 10**10, 7, None, None]
    assert [r["real"] for r in got] == [2, 2, 2.5, 2.5, None, None, 1000, None, 2, 1e10, 7, 0.1, 1e20]
    assert [r["bad"] for r in got] == [
        False, False, True, True, True, True, False, False, False, False, False, True, True]


def test_one_walk_through_a_document_reads_every_path(spark):
    texts = ['{"a":"x","b":{"c":1.50,"d":{"e":true}}}', '{"b":"text"}', '{"b":[{"c":1}]}', '{"b":null,"a":null}', '{"A":1,"B":{"c":2}}',
             '{"a":{"k":[1,2]},"b":{"c":1e3,"d":5}}', '{}', "[]", '{"a":"","b":{"c":"2","d":{"e":"no","f":0}}}']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_object(F.col("t")).alias("doc"))
    paths = ["$.a", "$.b.c", "$.b.d.e"]
    reader = PathReader([Field(path, path) for path in paths])
    read = reader.generate(docs, "doc", keep=["i"])
    one_by_one = docs.select("i", *[text_at(F.col("doc"), path) for path in paths])
    assert sorted(map(tuple, read.select("i", *map(reader.text, paths)).collect())) == sorted(map(tuple, one_by_one.collect()))
    generated = next(line for line in read._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate inline" in line)
    assert generated.count("variant_get(") == 1


def test_totals_that_differ_by_exactly_a_cent_agree(spark):
    def row(event, price, discount, total):
        return Row(event_id=event, unit_price=price, quantity=1, discount_amount=discount, shipping_cost=0.0, final_total=total)

    rows = spark.createDataFrame([row("same", 10.0, 0.0, 10.8), row("cent", 10.0, 0.0, 10.81), row("two", 10.0, 0.0, 10.82),
                                  row("tax", 12.57, 0.007501, 13.56)])
    got = {r["event_id"]: r for r in sales.reprice_purchases(rows).collect()}
    assert {k: r["mismatch"] for k, r in got.items()} == {"same": False, "cent": False, "two": True, "tax": False}
    assert got["tax"]["tax_amount"] == 1.0


def test_configuration_formats(spark):
    texts = ["[3, 4]", " [ 12 ] ", '["3", "4"]', "[3,4] junk", "[0]", "[1.5]", "3", "[]", '[3],"x":1', "[3.0]"]
    rows = spark.createDataFrame(
        [(str(i), t, 0.1, 0.1, None) for i, t in enumerate(texts)],
        "category_name string, seasonal_peak_months string, margin_rate double, return_rate double, description string") \
        .withColumns({"created_at": F.lit(datetime(2024, 1, 1)), "updated_at": F.lit(datetime(2024, 1, 1))})
    checked = config.check_config_table(rows, "product_categories")
    assert {r["category_name"] for r in checked.where("reason IS NULL").collect()} == {"0", "1", "7"}
    typed = spark.createDataFrame([("a", "[1.50, 1e3, \"x\"]", "ARRAY")],
                                  "parameter_name string, parameter_value string, parameter_type string")
    assert config.typed_parameters(typed).first()["array_value"] == ["1.50", "1e3", "x"]
    odd = typed.withColumn("parameter_value", F.lit('["a[b", 1.50]'))
    assert config.typed_parameters(odd).first()["array_value"] == ["a[b", "1.50"]
    months = rows.select(config.peak_months(F.col("seasonal_peak_months")).alias("m")).collect()
    assert [r["m"] for r in months][:4] == [[3, 4], [12], None, None]
    snapshot = json.loads(audit.fingerprint(rows.limit(1), "product_categories").first()["snapshot"])
    assert snapshot[0]["description"] is None


def test_mean_rating_is_rounded_once(spark):
    rows = spark.range(400).select(F.when(F.col("id") < 201, 4).otherwise(5).cast("bigint").alias("rating"))
    assert reviews.review_summary(rows).first()["avg_rating"] == 4.5
    few = spark.createDataFrame([(1,), (2,), (None,)], "rating bigint")
    assert reviews.review_summary(few).first() == Row(review_count=3, avg_rating=1.5)
    assert reviews.review_summary(few.limit(0)).first()["avg_rating"] is None


def test_accents_never_change_the_words(spark):
    words = "tr\u00e8s d\u00e9\u00e7u vi\u1ebft"
    forms = [words, unicodedata.normalize("NFD", words), "tres decu viet"]
    rows = spark.createDataFrame([(f,) for f in forms], "t string")
    assert {r[0] for r in rows.select(sentiment.normalise_text(F.col("t"))).collect()} == {"tres decu viet"}


def test_overall_classifier_scores(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "b")]
    rows = spark.createDataFrame(pairs, "actual_segment string, predicted_segment string")
    got = classifier.classifier_summary(rows).first()
    assert got["customers"] == 5 and got["accuracy"] == pytest.approx(0.6) and got["baseline_accuracy"] == 0.4
    assert got["weighted_recall"] == pytest.approx(got["accuracy"])
    assert got["macro_precision"] == pytest.approx((1 + 0.5 + 0) / 3)
    empty = classifier.classifier_summary(rows.limit(0)).first()
    assert empty["customers"] == 0 and all(v is None for v in empty[1:])


def test_weighted_labels_follow_the_weights_and_only_the_row(spark):
    weights = spark.createDataFrame([(1, "x", 1.0), (1, "y", 3.0), (1, "never", 0.0), (2, "z", 1.0)],
                                    "month int, label string, weight double")
    rows = spark.range(4000).select(F.col("id").cast("string").alias("who"), F.explode(F.array(F.lit(1), F.lit(2))).alias("month"))

    def drawn(df, seed=1):
        return {(r["who"], r["month"]): r["label"]
                for r in assign.weighted_assign(df, weights, "month", ["who", "month"], seed).collect()}

    first = drawn(rows)
    share = sum(label == "y" for label in first.values()) / 4000
    assert set(first.values()) == {"x", "y", "z"} and abs(share - 0.75) < 0.04
    some = drawn(rows.where("who < '2'").repartition(5))
    assert some == {key: first[key] for key in some}
    assert drawn(rows, 2) != first


def test_an_unreadable_target_fails_the_batch(spark, tmp_path):
    assert stream_refresh._earlier(spark, str(tmp_path / "none"), 3) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        stream_refresh._earlier(spark, str(tmp_path / "broken"), 3).count()
