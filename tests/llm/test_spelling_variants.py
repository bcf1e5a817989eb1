"""Spelling variants against a plain search. The words are made up for the tests."""

import random

import pytest

from tillroll.llm.spelling_variants import near_words, number_nodes, spelling_variants, trie_paths


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` to ``b``."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words: dict[str, int]) -> set[tuple]:
    found = {}
    for word, n in words.items():
        others = [(-m, other) for other, m in words.items() if near(word, other)]
        best = min(others, default=(0, None))
        found[word] = (len(others), *((best[1], -best[0]) if -best[0] >= 5 * n else (None, None)))
    rows = set()
    for word, (n_near, form, form_n) in found.items():
        root = word
        while found[root][1]:
            root = found[root][1]
        rows.add((word, form, root, words[word], n_near, form_n))
    return rows


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    rng = random.Random(5)
    stems = ["".join(rng.choices("aabbcé", k=rng.randint(6, 9))) for _ in range(60)]
    words = {"a" * 300: 7, "a" * 301: 40, "abcabc": 5, "abcabcd": 25, "abccabcd": 125, "abccabcdd": 625, "aabccabcdd": 3125}
    for stem in stems:
        words[stem] = rng.choice([5, 6, 30, 160])
        for _ in range(5):
            i = rng.randrange(len(stem))
            words[rng.choice([stem[:i] + stem[i + 1:] + "a", stem[:i] + "b" + stem[i:], stem[:i] + "c" + stem[i + 1:]])] = \
                rng.choice([5, 7, 29])
    return words


def test_equals_a_plain_search(spark, vocabulary):
    texts = [(i, f"{word.upper() if i % 3 else word}, 12 short\n" * n, "x") for i, (word, n) in enumerate(vocabulary.items())]
    words = {}
    for word, n in vocabulary.items():  # É has no lower case here
        for i, (other, _) in enumerate(vocabulary.items()):
            if other == word:
                key = "".join(c.lower() if c.isascii() else c for c in (word.upper() if i % 3 else word))
                words[key] = words.get(key, 0) + n
    docs = spark.createDataFrame([*texts, (None, None, "x"), (1, "", "x"), (2, "rareword rareword", "x")],
                                 "doc_id int, text string, word string").repartition(5)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(words) and set(rows) == plain(words)


def test_nodes_do_not_depend_on_ranges(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n bigint")
    for at_once in (7, 10_000):
        rows = number_nodes(words, "word", "nodes", at_once).collect()
        starts = {(node, row["word"][:i]) for row in rows for i, node in enumerate(row["nodes"])}
        assert len(starts) == len({node for node, _ in starts}) == len({start for _, start in starts})
    assert trie_paths(["ab", "abc", "b"], 1) == [[0, 1, 2], [0, 1, 2, 3], [0, 4]]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert near_words(spark.createDataFrame([("lonely", 9)], "word string, n bigint")).count() == 0
