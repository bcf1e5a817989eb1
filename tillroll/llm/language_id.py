"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of one fixed public
vocabulary. A word's probability is the sum, over all ways to cut it into
pieces, of the product of its pieces' probabilities; the forward algorithm
takes that sum without listing the cuts. A text's score is the sum of its
words' log-probabilities, and the best language's share of the posterior is
its confidence.

The piece probabilities are learned by expectation-maximisation over counted
words: each round spreads every word's count over its possible pieces, in
parallel tasks, and adds the expected counts up in Spark. Only the table of
pieces by languages, whose size the vocabulary fixes, reaches the driver.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import even_shares, fold_of, replace_columns
from tillroll.llm.word_table import WordTable
from tillroll.session import fresh_folder, ship_package
from tillroll.sources.tables import read_table

UNDETERMINED = "und"
WORD_START = "▁"
#: All but letters and the marks that belong to them.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+|(?<![\p{L}\p{M}])\p{M}+")
NO_PIECE, UNKNOWN = 0, 1
FLOOR = 1e-8


def read_pieces(path: str) -> list[str]:
    """The vocabulary's pieces in lower case, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).lower()
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)):
            found[piece] = None
    return list(found)


def letters_of(chunk: str) -> str:
    return chunk if chunk.isalpha() else NOT_LETTERS.sub("", chunk)


@dataclass(frozen=True)
class Cuts:
    """All pieces found in some words, ordered by where they start.

    A cell is a place in a word: the cells of the first places of all words
    come first, then those of the second places, and so on. ``begins[i]`` is
    the first piece that starts at place ``i``.
    """

    words: int
    longest: int
    begins: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


class Lattice:
    """Finds the pieces inside words and sums over their segmentations."""

    RESCALED_EVERY = 16

    def __init__(self, pieces: list[str]):
        self.rows: dict[str, int] = {}
        self.longest_piece = max(map(len, pieces), default=1)
        for piece in pieces:
            for end in range(1, len(piece)):
                self.rows.setdefault(piece[:end], NO_PIECE)
        self.rows.update((piece, i + 2) for i, piece in enumerate(pieces))

    def cut(self, words: list[str]) -> Cuts:
        """The pieces in each word; a character that is no piece is the unknown one."""
        get, n, reach = self.rows.get, len(words), self.longest_piece
        at, rows = [], []
        for k, word in enumerate(words):
            size = len(word)
            for start in range(size):
                row = get(word[start])
                cell = (start * n + k) * (reach + 1)
                at.append(cell + 1)
                rows.append(row or UNKNOWN)
                if row is None:
                    continue
                for end in range(start + 2, min(start + reach, size) + 1):
                    row = get(word[start:end])
                    if row is None:
                        break
                    if row:
                        at.append(cell + end - start)
                        rows.append(row)
        at, rows = np.array(at, np.int64), np.array(rows, np.int64)
        order = np.argsort(at)
        start, size = np.divmod(at[order], reach + 1)
        longest = max(map(len, words))
        return Cuts(n, longest, np.searchsorted(start, np.arange(longest + 1) * n), start, start + size * n, rows[order])

    def log_sums(self, words: list[str], chance: np.ndarray) -> np.ndarray:
        """``[word, language]`` -> log-probability of the whole word, over all segmentations."""
        cuts = self.cut(words)
        n, many = cuts.words, chance.shape[1]
        total, scale = np.zeros(((cuts.longest + 1) * n, many)), np.zeros((n, many))
        total[:n] = 1
        for place in range(cuts.longest):
            if place and place % self.RESCALED_EVERY == 0:
                ahead = total[place * n:(place + self.longest_piece) * n].reshape(-1, n, many)
                most = ahead.max(axis=0)
                most[most == 0] = 1
                ahead /= most
                scale += np.log(most)
            here = slice(cuts.begins[place], cuts.begins[place + 1])
            total[cuts.end[here]] += total[cuts.start[here]] * chance[cuts.row[here]]
        ends = np.array(list(map(len, words))) * n + np.arange(n)
        return np.log(total[ends]) + scale


def _groups(words: list[str], cells: int = 60_000) -> Iterator[slice]:
    """Neighbours among words sorted by length, few enough that their places fit into ``cells``; a longer word is alone."""
    first = 0
    for i, word in enumerate(words):
        if i > first and (len(word) + 1) * (i - first + 1) > cells:
            yield slice(first, i)
            first = i
    if words:
        yield slice(first, len(words))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row for each piece, one column for each language."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray


class TextScores:
    """Log-probabilities of texts in each language; the last column counts letters."""

    def __init__(self, model: LanguageModel):
        self.lattice, self.chance = Lattice(model.pieces), model.chance
        self.table = WordTable(self._rows, len(model.languages) + 1)

    def words(self, words: list[str]) -> np.ndarray:
        """``[word, language]``: each word's log-probability."""
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        marked = [WORD_START + words[k] for k in order]
        out = np.zeros((len(words), self.chance.shape[1]))
        for some in _groups(marked):
            out[order[some]] = self.lattice.log_sums(marked[some], self.chance)
        return out

    def _rows(self, chunks: list[str]) -> np.ndarray:
        letters = list(map(letters_of, chunks))
        distinct = {word: i for i, word in enumerate(dict.fromkeys(filter(None, letters)))}
        rows = np.zeros((len(distinct) + 1, self.table.width))
        if distinct:
            rows[:-1, :-1] = self.words(list(distinct))
            rows[:-1, -1] = list(map(len, distinct))
        return rows[[distinct.get(word, -1) for word in letters]]

    def texts(self, texts: list[str]) -> np.ndarray:
        return self.table.sums([text.lower().split() for text in texts])


def _count_words(languages: list[str], flush: int = 400_000):
    place = {lang: i for i, lang in enumerate(languages)}

    def counted(counts: list[Counter]) -> Iterator[pd.DataFrame]:
        for lang, chunks in enumerate(counts):
            words: Counter = Counter()
            for chunk, n in chunks.items():
                if word := letters_of(chunk):
                    words[word] += n
            chunks.clear()
            if words:
                yield pd.DataFrame({"word": pd.Series(list(words), dtype=object), "lang": lang, "n": list(words.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: list[Counter] = [Counter() for _ in languages]
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts[place[lang]].update(text.lower().split())
                if sum(map(len, counts)) > flush:
                    yield from counted(counts)
        yield from counted(counts)

    return count


def _expected(pieces: list[str], chance: np.ndarray, part: int = 32):
    """Spreads word counts over pieces in proportion to the segmentations that use them.

    Words of more than ``part`` characters are counted in parts of that length.
    """

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, many = Lattice(pieces), chance.shape[1]
        total = np.zeros(chance.size)
        for batch in batches:
            parts = [((WORD_START + word)[i:i + part], lang, n) for word, lang, n in
                     zip(batch["word"], batch["lang"], batch["n"]) for i in range(0, len(word) + 1, part)]
            parts.sort(key=lambda x: len(x[0]))
            words = [word for word, _, _ in parts]
            langs, counts = (np.array([x[i] for x in parts], np.int64) for i in (1, 2))
            for some in _groups(words):
                cuts = lattice.cut(words[some])
                n = cuts.words
                flat = cuts.row * many + langs[some][cuts.start % n]
                here = chance.reshape(-1)[flat]
                before, after = np.zeros((cuts.longest + 1) * n), np.zeros((cuts.longest + 1) * n)
                before[:n] = 1
                after[np.array(list(map(len, words[some]))) * n + np.arange(n)] = 1
                steps = [slice(*cuts.begins[i:i + 2]) for i in range(cuts.longest)]
                for at in steps:
                    before[cuts.end[at]] += before[cuts.start[at]] * here[at]
                for place in reversed(range(cuts.longest)):
                    at = steps[place]
                    after[place * n:(place + 1) * n] += np.bincount(
                        cuts.start[at] - place * n, after[cuts.end[at]] * here[at], n)
                weight = counts[some] / after[:n]
                total += np.bincount(flat, before[cuts.start] * here * after[cuts.end] * weight[cuts.start % n], total.size)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "expected": total[at]})

    return expect


def train(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", max_docs: int = 50_000,
          rounds: int = 3) -> LanguageModel:
    """Learns piece probabilities from the labelled rows of ``docs``.

    ``vocabulary`` is the path of a public sentencepiece model; only its list
    of pieces is used. Rows without text or label are left out. Above
    ``max_docs`` labelled rows a random sample of about that many is used, with
    equal numbers of each language and all rows of languages that have fewer.
    Without labelled rows the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    known = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(known), read_pieces(vocabulary)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 2, 0)))
    many = sum(known.values()) > max_docs
    sample = labelled.sampleBy("lang", even_shares(known, max_docs), seed=11) if many else labelled
    folder = fresh_folder(spark, "language-words")
    (sample.mapInPandas(_count_words(languages), "word string, lang int, n bigint")
        .groupBy("word", "lang").agg(F.sum("n").alias("n")).write.parquet(folder))
    words = spark.read.parquet(folder)
    sizes = np.array([1, 1] + [len(piece) for piece in pieces])
    chance = np.repeat((0.01 ** sizes)[:, None], len(languages), axis=1)
    chance[NO_PIECE] = 0
    for _ in range(rounds):
        sums = (words.mapInPandas(_expected(pieces, chance), "at bigint, expected double")
                .groupBy("at").agg(F.sum("expected").alias("expected")).toPandas())
        expected = np.zeros(chance.size)
        expected[sums["at"].to_numpy()] = sums["expected"].to_numpy()
        expected = expected.reshape(chance.shape)
        expected[NO_PIECE] = 0
        chance = expected / np.maximum(expected.sum(axis=0), 1) + FLOOR
        chance[NO_PIECE] = 0
    return LanguageModel(languages, pieces, chance)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Texts that are null or hold no letter, and all texts under a model that
    knows no language, get ``und`` and 0. Columns of those names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        scores = TextScores(known)
        for batch in batches:
            langs, best = [], []
            for i in range(0, len(batch), 100):
                some = scores.texts([value or "" for value in batch.iloc[i:i + 100]])
                for row in some:
                    if row[-1] < 0.5 or not known.languages:
                        langs.append(UNDETERMINED)
                        best.append(0.0)
                        continue
                    top = int(row[:-1].argmax())
                    langs.append(known.languages[top])
                    best.append(float(1 / np.exp(row[:-1] - row[top]).sum()))
            yield pd.DataFrame({"lang": langs, "score": best})

    predicted = F.pandas_udf(predict, "lang string, score double")(F.col(text))
    found = docs.withColumn("__language", predicted)
    return replace_columns(found, {"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")}) \
        .drop("__language")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, root, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    model = train(docs.where(~F.col("held_out")), default_vocabulary())
    return identify(docs.select("doc_id", "held_out", "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
