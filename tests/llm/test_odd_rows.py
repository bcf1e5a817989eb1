"""Nulls, empty texts, repeated rows, clashing columns and empty tables. All texts are made up for the tests."""

import pytest

from tillroll.llm.boilerplate import remove_shared_lines
from tillroll.llm.decontamination import find_leaks, split_items
from tillroll.llm.language_id import default_vocabulary, identify, train
from tillroll.llm.mixing import mix_sources
from tillroll.llm.winnowing import likeness, with_fingerprint, with_next


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "the cat sat on the mat and the dog was there", "en", "a", 0), (2, None, "en", "a", 0),
            (3, "", None, None, 0), (4, "der hund und die katze sind nicht hier im haus", "de", "b", 0),
            (4, "der hund und die katze sind nicht hier im haus", "de", "b", 0), (None, "123 !!", None, "b", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, copy int")


def test_language(docs):
    model = train(docs, default_vocabulary())
    found = {r["text"]: r["lang_pred"] for r in identify(docs, model).collect()}
    assert found == {docs.first()["text"]: "en", None: "und", "": "und", "123 !!": "und",
                     "der hund und die katze sind nicht hier im haus": "de"}
    nothing = train(docs.limit(0), default_vocabulary())
    assert {r["lang_pred"] for r in identify(docs, nothing).collect()} == {"und"}


def test_rare_language_is_learned_from_a_sample(spark):
    english, german = "the cat sat on the mat and the dog was there", "der hund und die katze sind nicht hier im haus"
    rows = [(english, "en")] * 3000 + [(german, "de")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = identify(docs.distinct(), train(docs, default_vocabulary(), max_docs=60)).collect()
    assert {r["text"]: r["lang_pred"] for r in found} == {english: "en", german: "de"}


def test_mixture(docs):
    mixed = mix_sources(docs, size=200.0, flatten=0.0)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "rate", "copy"]
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 400) < 120 for n in shares.values()) and set(shares) == {"a", "b", None}
    assert mix_sources(docs, weights={"a": 1}, size=5.0).where("source = 'b' OR source IS NULL").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_leaks(spark, docs):
    items = spark.createDataFrame([(7, "The cat sat on the mat, and the dog was there."), (8, None), (None, "x"), (9, "")],
                                  "item_id bigint, text string")
    found = find_leaks(docs, split_items(items))
    assert {r["doc_id"] for r in found.where("size(leaks) > 0").collect()} == {1}
    assert found.count() == docs.count()
    assert find_leaks(docs, split_items(items.limit(0))).where("size(leaks) > 0").count() == 0


def test_shared_lines(spark):
    rows = [(i, f"own text {i}\n\nAll rights  reserved", f"s{i % 4}") for i in range(12)] + [(20, None, "s1"), (21, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    cleaned = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_shared_lines(docs, min_sites=4).collect()}
    assert cleaned == {**{i: (f"own text {i}\n", 1) for i in range(12)}, 20: (None, 0), 21: ("", 0)}
    assert {r["lines_removed"] for r in remove_shared_lines(docs, min_sites=5).collect()} == {0}


def test_shared_lines_with_repeated_rows_and_a_clashing_column(spark):
    rows = [(i // 2 if i < 12 else None, f"own text {i // 2}\nSUBSCRIBE now", f"s{i // 2 % 4}", "old") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lines_removed string")
    cleaned = remove_shared_lines(docs, min_sites=4)
    assert sorted(cleaned.columns) == sorted(docs.columns)
    assert sorted((r["text"], r["lines_removed"]) for r in cleaned.collect()) == \
        sorted((f"own text {i // 2}", 1) for i in range(16))
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_leak_at_the_end_of_a_very_long_text(spark):
    item = "which river runs through the old town of the northern harbour city and what is it called"
    texts = [(1, "filler words without meaning " * 50_000 + item, 0), (2, "filler words without meaning " * 50_000, 0)]
    docs = spark.createDataFrame(texts * 2, "doc_id bigint, text string, leaks int")
    items = split_items(spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    found = find_leaks(docs, items)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"], [leak["item_id"] for leak in r["leaks"]]) for r in found.select("doc_id", "leaks").collect()) \
        == [(1, [7]), (1, [7]), (2, []), (2, [])]


def test_fingerprints_choose_the_rightmost_least_hash(spark):
    texts = [None, "", "one", "a b c d e f", " ".join("ab"[i % 2] for i in range(40)), " ".join(map(str, range(100)))]
    rows = with_fingerprint(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), "text", "f", 2, 4)
    runs = with_fingerprint(rows, "text", "every", 2, 1)
    for row in runs.orderBy("i").collect():
        hashes = [value >> 24 for value in row["every"]]
        windows = [hashes[i:i + 4] for i in range(max(1, len(hashes) - 3))] if hashes else []
        places = {i + max(j for j, h in enumerate(w) if h == min(w)) for i, w in enumerate(windows)}
        assert sorted((1 << 24) - 1 - (value & ((1 << 24) - 1)) for value in row["f"]) == sorted(places)
    assert [r[0] for r in rows.where("i < 2").select(likeness("f", "f")).collect()] == [1.0, 1.0]


def test_next_row_over_many_ranges(spark):
    rows = spark.range(1, 500).selectExpr("id * id AS k", "cast(id AS string) AS text")
    found = {r["k"]: r["n"] for r in with_next(rows, "k", {"n": "text"}, rows_at_once=20).collect()}
    assert found == {i * i: str(i - 1 or 499) for i in range(1, 500)}
    assert with_next(rows.limit(1), "k", {"n": "text"}).first()["n"] == "1"
    assert with_next(rows.limit(0), "k", {"n": "text"}).count() == 0


def test_next_row_with_null_and_equal_ids(spark):
    ids = [None, None, None, *[5] * 30, *range(40), -3]
    rows = spark.createDataFrame([(k, str(i)) for i, k in enumerate(ids)], "k bigint, text string")
    follows = {r["text"]: r["n"] for r in with_next(rows, "k", {"n": "text"}, rows_at_once=10).collect()}
    order, at = [], "0"
    while at not in order:
        order.append(at)
        at = follows[at]
    assert at == "0" and len(order) == len(ids)
    keys = [-100 if ids[int(text)] is None else ids[int(text)] for text in order]
    assert sum(after > before for before, after in zip(keys, keys[1:] + keys[:1])) == 1
