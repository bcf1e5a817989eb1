"""Near duplicates against a brute-force search. All texts here are made up for the tests."""

import random

from tillroll.llm.components import components
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicates


def _expected(texts: dict[int, str | None], words: int, similarity: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        found = (text or "").lower().split()
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {key: key for key in texts}

    def find(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in keys}


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    word = [f"w{i}" for i in range(500)]
    common = " ".join(rng.choices(word, k=60))
    base = rng.choices(word, k=80)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two", 6: "one two three"}
    for _ in range(150):  # many edited copies of one text, of which only some are similar to each other
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(80)] = rng.choice(word)
        texts[len(texts)] = " ".join(copy)
    for _ in range(60):  # texts that share one passage and little else
        texts[len(texts)] = common + " " + " ".join(rng.choices(word, k=rng.randint(0, 60)))
    for _ in range(100):
        texts[len(texts)] = " ".join(rng.choices(word, k=rng.randint(1, 40)))
    for _ in range(40):
        texts[len(texts)] = texts[7]
    return texts


def test_equals_brute_force_with_small_and_large_nodes_and_blocks(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    expected = _expected(texts, 3, 85)
    for limits in ({}, {"small": 8, "depth": 4, "block": 32}):
        found = near_duplicates(docs, words=3, similarity=85, **limits).collect()
        assert {row["doc_id"]: row["component_id"] for row in found} == expected
        assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in found)
        assert {row["doc_id"]: row["n_shingles"] for row in found if row["doc_id"] < 7} == \
            {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1}


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z"), (None, "a b c d e f", "n"), (4, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row["component_id"] for row in kept.collect()} == {"x", "z", None}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_without_ids_and_with_repeated_ids(spark):
    one, two, three = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(None, one), (None, one), (5, two), (5, two), (5, three), (6, three), (4, three), (None, two)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda row: row[1]) == [(None, one), (5, two), (4, three)]


def test_components_of_a_long_path(spark):
    path = list(range(400))
    random.Random(1).shuffle(path)
    links = spark.createDataFrame(list(zip(path, path[1:])) + [(1000, 1001)], "a bigint, b bigint").repartition(7)
    found = {row["id"]: row["component"] for row in components(links).collect()}
    assert found == {**{i: 0 for i in path}, 1000: 1000, 1001: 1000}
