"""Words that differ by one letter, and the spelling that each variant stands for.

Every word is a path through two tries: one of words from their start, one
from their end. The nodes of both are numbered, so leaving out a word's letter
``i`` gives a pair of integers: the node before the letter and the node after
it. Two words are one replacement apart if leaving out the same place gives
the same pair, and one insertion apart if the pair also is a cut between two
letters of the other word. One grouping by pairs therefore finds exactly the
near words. A group holds at most one word for each letter of the alphabet and
one cut, so no group grows with the number of words.

Trie nodes are numbered in parallel: words are dealt into ranges in sorted
order, and a range numbers the nodes that its words reach first. Only the
first words of the ranges are on paths that several ranges share; their nodes
are numbered beforehand.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_folder, ship_package

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
RANGE = 1 << 40  # room for the numbers of one range of words


def _written(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _count_words(letters: str, least: int, most: int = 300_000):
    """Tasks' counts of runs of at least ``least`` letters, given out when ``most`` distinct ones have come together."""

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.translate(LOWER) for word in words], pa.string()),
                                           pa.array(words.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, words = re.compile(f"[{letters}]{{{least},}}"), Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(runs.findall(text.as_py() or ""))
                if len(words) > most:
                    yield counted(words)
                    words = Counter()
        yield counted(words)

    return count


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5,
                letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n`` of runs of letters, A-Z in lower case, that are long and frequent enough."""
    return docs.select(F.col(text).alias("text")) \
        .mapInArrow(_count_words(letters, least_letters), "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def trie_paths(words: list[str], first: int, before: tuple[str, list[int]] = ("", [0]),
               after: tuple[str, list[int]] = ("", [0])) -> list[list[int]]:
    """Each word's trie nodes, the root first, for words in ascending order.

    A node takes the next number, from ``first`` on, when a word reaches it for
    the first time. ``before`` and ``after`` are a word that is not greater and
    one that is not less than all of them, with their nodes.
    """
    paths = []
    last, path = before
    for word in words:
        shared = len(commonprefix((last, word)))
        path = path[:shared + 1] + list(range(first, first + len(word) - shared))
        first += len(word) - shared
        ahead = len(commonprefix((after[0], word)))
        path[:ahead + 1] = after[1][:ahead + 1]
        last = word
        paths.append(path)
    return paths


def number_nodes(words: DataFrame, spelled: str, nodes: str, at_once: int = 50_000) -> DataFrame:
    """``words`` with the numbers of the trie nodes along the column ``spelled``, the root first.

    Words are distinct. About ``at_once`` of them are numbered in one task.
    """
    ranges = max(1, math.ceil(words.count() / at_once))
    dealt = _written(words.repartitionByRange(ranges, spelled).withColumn("range", F.spark_partition_id()), "word-ranges")
    # One word for each range reaches the driver.
    fences = sorted(row[0] for row in dealt.groupBy("range").agg(F.min(spelled)).select(f"min({spelled})").collect())
    known = list(zip(fences, trie_paths(fences, 1), strict=True))

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(spelled)
        here = bisect_right(fences, rows[spelled].iloc[0])
        return rows.drop(columns="range").assign(**{nodes: trie_paths(
            list(rows[spelled]), here * RANGE, known[here - 1], *known[here:here + 1])})

    schema = dealt.drop("range").withColumn(nodes, F.array(F.lit(0).cast("bigint"))).schema
    return dealt.groupBy("range").applyInPandas(number, schema)


def near_words(words: DataFrame) -> DataFrame:
    """For words with a near word: how many there are (``n_near``) and the most frequent one (``near``, ``near_n``).

    ``words`` has distinct ``word`` with ``n``. Of equally frequent near words
    the first in code-point order counts.
    """
    forward = number_nodes(words, "word", "starts")
    backward = number_nodes(words.select("word", F.reverse("word").alias("turned")), "turned", "ends")
    both = forward.join(backward.select("word", "ends"), "word").withColumn("letters", F.split("word", ""))

    def place(i, after, cut: bool):
        # Of equal neighbouring letters only the first may be left out, so that a shorter word is found once.
        drops = F.lit(False) if cut else ~F.equal_null(F.get("letters", i), F.get("letters", i - 1))
        return F.struct(F.get("starts", i).alias("start"), F.get("ends", after).alias("end"),
                        F.lit(cut).alias("cut"), drops.alias("drops"))

    size = F.size("starts") - 1
    left_out = F.transform(F.sequence(F.lit(0), size - 1), lambda i: place(i, size - i - 1, cut=False))
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: place(i, size - i, cut=True))
    places = both.select("word", "n", F.inline(F.concat(left_out, cuts)))
    member = F.struct("word", "n", "cut", "drops")
    groups = places.groupBy("start", "end").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    me = F.col("me")
    near = F.filter("members", lambda other: (other["word"] != me["word"]) & F.when(me["cut"], other["drops"])
                    .when(other["cut"], me["drops"]).otherwise(True))
    best = F.array_min(F.transform("near", lambda other: F.struct((-other["n"]).alias("n"), other["word"].alias("word"))))
    return groups.select("members", F.explode("members").alias("me")).select(me["word"].alias("word"), near.alias("near")) \
        .where(F.size("near") > 0) \
        .groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best")) \
        .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s, for chains of at most ``steps`` links.

    Every round doubles the length of chain that a row has followed.
    """
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = _written(found.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                         "spelling-roots")
    return found


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """One row for every frequent word of the texts, with the spelling it is probably a variant of.

    Words are runs of letters with A-Z in lower case, of at least
    ``least_letters`` letters and ``least_count`` occurrences (``n``). Words are
    near if one inserted, deleted or replaced letter makes one the other. A
    word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often, else null; ``root`` follows forms to the last.
    Null and empty texts have no words; repeated rows count each time; an empty
    table gives no rows. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    words = _written(count_words(docs, text, least_letters, least_count), "frequent-words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = _written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    # Each link multiplies the number of occurrences by the ratio, which bounds a chain's length.
    most = found.agg(F.max("n")).first()[0] or 1
    ends = roots(found.where("form IS NOT NULL"), math.ceil(math.log(most, ratio)))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
