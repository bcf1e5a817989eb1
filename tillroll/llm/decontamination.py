"""Finding benchmark items in training documents.

The benchmark's items form an inverted index with BM25 weights, scaled so that
a passage holding a whole item scores 1. Every document is cut into
overlapping passages, long enough that one of them holds any leaked item
whole, and every passage is a query. As in block-max WAND, postings are kept
in blocks with the highest weight that a term has in each: only blocks whose
sum of maxima can reach the threshold are opened and scored. The bounds are
taken for many passages at once. All items above the threshold are then
verified: runs of the question's words and the words of the answer must stand
in the passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import replace_columns
from tillroll.session import ship_package
from tillroll.sources.tables import read_table

LEAK = "item_id bigint, score double, question_overlap double, answer_overlap double, first_word bigint"
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text without ASCII punctuation, with A-Z lowered."""
    return text.translate(PLAIN).split()


def _runs(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


class ItemIndex:
    """BM25 weights of the items' terms, by term and block of items."""

    def __init__(self, ids: list[int], questions: list[list[bytes]], answers: list[list[bytes]], threshold: float,
                 block: int = 4, k1: float = 1.2, b: float = 0.75):
        self.ids, self.questions, self.answers = ids, questions, answers
        self.threshold, self.block = threshold, block
        items = [q + a for q, a in zip(questions, answers)]
        n, mean = len(items), sum(map(len, items)) / len(items)
        held = Counter(term for item in items for term in set(item))
        rarity = {term: np.log(1 + (n - k + 0.5) / (k + 0.5)) for term, k in held.items()}
        self.weights = []
        for item in items:
            row = {term: rarity[term] * k * (k1 + 1) / (k + k1 * (1 - b + b * len(item) / mean))
                   for term, k in Counter(item).items()}
            total = sum(row.values())
            self.weights.append({term: weight / total for term, weight in row.items()})
        self.stride = max(64, *map(len, items))
        self._build(held)

    def _build(self, held: Counter) -> None:
        """Block maxima of the telling terms; frequent terms only count as a sum that no block exceeds."""
        blocks = -(-len(self.ids) // self.block)
        self.frequent = np.zeros(len(self.ids))
        telling = dict(held)
        postings: dict[bytes, list[int]] = {}
        for i, row in enumerate(self.weights):
            for term in row:
                postings.setdefault(term, []).append(i)
        for term, _ in held.most_common():
            more = self.frequent.copy()
            for i in postings[term]:
                more[i] += self.weights[i][term]
            if more.max() > self.threshold / 2:
                break
            self.frequent = more
            del telling[term]
        self.terms = {term: i for i, term in enumerate(telling)}
        maxima = [Counter() for _ in telling]
        for term, at in self.terms.items():
            for i in postings[term]:
                maxima[at][i // self.block] = max(maxima[at][i // self.block], self.weights[i][term])
        sizes = np.array([len(row) for row in maxima], np.int64)
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.blocks = np.array([k for row in maxima for k in row], np.int64)
        self.maxima = np.array([w for row in maxima for w in row.values()])
        padded = np.pad(self.frequent, (0, blocks * self.block - len(self.frequent)))
        self.needed = self.threshold - padded.reshape(blocks, self.block).max(axis=1) - 1e-9

    def passages(self, split: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """Document, first word and block for every passage and block that may reach the threshold."""
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        counts = np.maximum(1, -(-sizes // self.stride) - 1)
        firsts = counts.cumsum() - counts
        keys = []
        for words, count, first in zip(split, counts, firsts):
            found = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(found >= 0)
            cell, term = at // self.stride, found[at]
            for passage in (cell, cell - 1):
                inside = (passage >= 0) & (passage < count)
                keys.append((first + passage[inside]) * len(self.terms) + term[inside])
        passage, term = np.divmod(np.unique(np.concatenate(keys)), max(1, len(self.terms)))
        many = self.sizes[term]
        if not many.sum():
            return
        at = np.repeat(self.starts[term] - many.cumsum() + many, many) + np.arange(many.sum())
        width = len(self.needed)
        total, bounds = int(counts.sum()), self.needed
        lines = max(1, 4_000_000 // width)
        place = np.repeat(passage, many) * width + self.blocks[at]
        for low in range(0, total, lines):
            high = min(total, low + lines)
            a, b = np.searchsorted(passage, [low, high])
            a, b = many[:a].sum(), many[:b].sum()
            sums = np.bincount(place[a:b] - low * width, self.maxima[at[a:b]], (high - low) * width)
            for row, block in zip(*np.nonzero(sums.reshape(-1, width) >= bounds)):
                doc = int(np.searchsorted(firsts, low + row, side="right")) - 1
                yield doc, int(low + row - firsts[doc]) * self.stride, int(block)

    def leaks(self, split: list[list[bytes]], overlap: float, run: int) -> list[list[tuple]]:
        """For each document the verified items, each with its best passage."""
        out: list[dict[int, tuple]] = [{} for _ in split]
        for doc, first, block in self.passages(split):
            passage = split[doc][first:first + 2 * self.stride]
            held = set(passage)
            for i in range(block * self.block, min(len(self.ids), (block + 1) * self.block)):
                score = sum(weight for term, weight in self.weights[i].items() if term in held)
                if score < self.threshold - 1e-9 or (i in out[doc] and out[doc][i][1] >= score):
                    continue
                size = min(run, len(self.questions[i]))
                runs, answer = _runs(self.questions[i], size), self.answers[i]
                question_overlap = len(runs & _runs(passage, size)) / len(runs)
                answer_overlap = sum(word in held for word in answer) / len(answer) if answer else 1.0
                if min(question_overlap, answer_overlap) >= overlap:
                    out[doc][i] = (self.ids[i], score, question_overlap, answer_overlap, first)
        return [list(found.values()) for found in out]


def split_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                answer_share: float = 0.25) -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of items that come as one text; the last words are the answer."""
    words = F.split(F.trim(F.col(text)), r"\s+")
    head = F.size(words) - F.floor(F.size(words) * answer_share).cast("int")
    return benchmark.select(
        F.col(item_id).alias("item_id"), F.array_join(F.slice(words, F.lit(1), head), " ").alias("question"),
        F.array_join(F.slice(words, head + 1, F.size(words)), " ").alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.7, overlap: float = 0.6,
               run: int = 3, items_at_once: int = 20_000) -> DataFrame:
    """``docs`` with the array column ``leaks``: the benchmark items found in each text.

    ``items`` has ``item_id``, ``question`` and ``answer``; items without words
    are left out, as is a missing answer. An item is found if a passage
    reaches ``threshold`` of its BM25 weight and ``overlap`` of both the
    question's runs of ``run`` words and the answer's words. The index goes
    to all tasks in parts of about ``items_at_once`` items; the documents are
    read once, whatever the number of parts. A null text holds nothing. A
    column named ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("bigint"), *[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("question", "answer")])
    parts = max(1, -(-named.count() // items_at_once))
    found = []
    for part in range(parts):
        rows = [(row["item_id"], words_of(row["question"]), words_of(row["answer"]))
                for row in named.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]
        rows = sorted(row for row in rows if row[1])
        if rows:
            found.append(_finder(spark.sparkContext.broadcast(ItemIndex(*map(list, zip(*rows)), threshold)),
                                 overlap, run)(F.col(text).cast("binary")))
    none = F.array().cast(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ',')}>>")
    return replace_columns(docs, {"leaks": F.concat(none, *found) if found else none})


def _finder(index, overlap: float, run: int):
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for i in range(0, len(batch), 100):
                split = [words_of(text or b"") for text in batch.iloc[i:i + 100]]
                out.extend([dict(zip(("item_id", "score", "question_overlap", "answer_overlap", "first_word"), leak))
                            for leak in leaks] for leaks in index.value.leaks(split, overlap, run))
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(find, f"array<struct<{LEAK.replace(' ', ':').replace(',:', ',')}>>")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the scores of its best passage."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, split_items(read_table(spark, root, "benchmark")))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
