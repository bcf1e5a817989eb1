"""Piece probabilities of words against a list of all their segmentations. All texts are made up for the tests."""

import math
import random

import numpy as np

from tillroll.llm.language_id import UNDETERMINED, WORD_START, LanguageModel, TextScores, default_vocabulary, identify, letters_of, train


def all_cuts(word: str, chance: dict[str, float], unknown: float) -> float:
    if not word:
        return 1.0
    known = sum(chance[word[:i]] * all_cuts(word[i:], chance, unknown) for i in range(1, len(word) + 1) if word[:i] in chance)
    return known if word[0] in chance else known + unknown * all_cuts(word[1:], chance, unknown)


def test_sums_equal_a_list_of_all_segmentations():
    rng = random.Random(3)
    pieces = [WORD_START, "a", "b", "ab", "ba", "aab", WORD_START + "a", WORD_START + "ab", "abababababab", "cab"]
    chance = np.vstack([[0, 0], np.random.default_rng(3).random((len(pieces) + 1, 2)) / 4])
    scores = TextScores(LanguageModel(["x", "y"], pieces, chance))
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 15))) for _ in range(60)] + ["ab" * 6, "b"]
    for word, found in zip(words, scores.words(words)):
        for lang in (0, 1):
            expected = all_cuts(WORD_START + word, dict(zip(pieces, chance[2:, lang])), chance[1, lang])
            assert math.isclose(found[lang], math.log(expected), rel_tol=1e-9)


def test_a_very_long_word_is_summed_as_a_whole():
    pieces = [WORD_START, "a", "aa"]
    one, two = 0.001, 0.002
    scores = TextScores(LanguageModel(["x"], pieces, np.array([[0], [1e-8], [1.0], [one], [two]])))
    before, now, log = 1.0, one, 0.0
    for _ in range(4999):
        before, now = now, one * now + two * before
        log, before, now = log + math.log(now), before / now, 1.0
    assert math.isclose(scores.words(["a" * 5000])[0, 0], log, rel_tol=1e-9)


def test_only_letters_make_a_language(spark):
    assert [letters_of(x) for x in ("½", "a²b", "́", "निश", "x_1", "é")] == ["", "ab", "", "निश", "x", "é"]
    rows = [(i, *pair) for i, pair in enumerate([("the house and the garden", "en"), ("das Haus und der Garten", "de")] * 20)]
    rows += [(100, "½ ² ①", None), (101, None, "en"), (102, "", None), (103, "und das Haus", None), (103, "und das Haus", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {r["doc_id"]: r for r in identify(docs, train(docs, default_vocabulary())).collect()}
    assert [found[i]["lang_pred"] for i in range(100, 104)] == [UNDETERMINED] * 3 + ["de"]
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:40])
