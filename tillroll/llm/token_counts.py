"""Token counts of whole texts, without their token ids.

A byte-level tokenizer first splits a text into pre-tokens (a word with the
space before it, a run of digits, ...) and then merges bytes inside each one.
A pre-token therefore gives the same number of tokens wherever it stands. So
every distinct pre-token of the corpus is encoded once, and a text's count is
the sum over its pre-tokens:

1. tasks count their pre-tokens, Spark adds the counts up, and each distinct
   pre-token is encoded;
2. the most frequent ones, a table of bounded size, go to every task, which
   sums them where the text is;
3. the others are rare by definition, so a text's rare pre-tokens are joined
   with the table by a shuffle that no single key can fill.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import fresh_folder, ship_package
from tillroll.sources.tables import read_table

# The split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def younger_letters() -> re.Pattern:
    """Matches what the pattern module takes for letters or digits and the interpreter's Unicode tables don't know."""
    import regex

    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))))
    ranges: list[list[str]] = []
    for c in letters:
        if unicodedata.category(c) == "Cn":
            if ranges and ord(c) == ord(ranges[-1][1]) + 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
    # The first test, one range, is quick and enough for most texts.
    return re.compile(f"(?=[{ranges[0][0]}-\U0010ffff])[" + "".join(f"{first}-{last}" for first, last in ranges) + "]")


class PreTokens:
    """Splits texts as the tokenizer file ``path`` does, special strings apart.

    The pattern module is several times faster than the tokenizer's own
    splitter but may know letters that were added to Unicode later; texts with
    such characters go through the tokenizer's splitter.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Regex, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings["pre_tokenizer"] or {}
        if before.get("type") != "ByteLevel" or not before.get("use_regex", True) or before.get("add_prefix_space") \
                or settings["normalizer"]:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        self.find = regex.compile(SPLIT).findall
        self.own = pre_tokenizers.Split(Regex(SPLIT), "isolated")
        self.unsure = younger_letters().search
        special = sorted((token["content"] for token in settings["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _plain(self, text: str) -> list[str]:
        if text.isascii() or not self.unsure(text):
            return self.find(text)
        return [piece for piece, _ in self.own.pre_tokenize_str(text)]

    def __call__(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        found = []
        for i, part in enumerate(parts):
            found += [part] if i % 2 else self._plain(part)
        return found


def _texts(batch: pa.RecordBatch, column: str, at_once: int = 500) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts, so that few texts are Python objects at a time."""
    for start in range(0, batch.num_rows, at_once):
        part = batch.slice(start, at_once)
        yield part, [text or "" for text in part.column(column).to_pylist()]


def _count_pieces(path: str, most: int = 300_000):
    """Tasks' counts of their pre-tokens, given out whenever ``most`` distinct ones have come together."""

    def counted(pieces: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.string()), pa.array(pieces.values(), pa.int64())],
                                          ["piece", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = PreTokens(path), Counter()
        for batch in batches:
            for _, texts in _texts(batch, "text"):
                for text in texts:
                    pieces.update(split(text))
                if len(pieces) > most:
                    yield counted(pieces)
                    pieces = Counter()
        yield counted(pieces)

    return count


def _encode(path: str):
    """The number of tokens of each distinct pre-token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array(map(len, found), pa.int64()))

    return encode


def _sum_known(path: str, known):
    """Each text's tokens in known pre-tokens, and its other pre-tokens with their counts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, tokens = PreTokens(path), known.value
        for batch in batches:
            for part, texts in _texts(batch, "__text"):
                sums, rest = [], []
                for text in texts:
                    found = [(piece, tokens.get(piece)) for piece in split(text)]
                    sums.append(sum(n for _, n in found if n))
                    rest.append(list(Counter(piece for piece, n in found if n is None).items()))
                kept = part.drop_columns(["__text"])
                yield kept.append_column("__known", pa.array(sums, pa.int64())).append_column(
                    "__rest", pa.array([[{"piece": p, "n": n} for p, n in row] for row in rest],
                                       pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())]))))

    return add


def encode_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token of the texts: ``piece``, ``n`` (how often it occurs) and ``tokens``, as a written table."""
    folder = fresh_folder(docs.sparkSession, "pre-tokens")
    docs.select(F.col(text).alias("text")).mapInArrow(_count_pieces(path), "piece string, n bigint") \
        .groupBy("piece").agg(F.sum("n").alias("n")) \
        .mapInArrow(_encode(path), "piece string, n bigint, tokens bigint").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def most_frequent(pieces: DataFrame, most: int) -> DataFrame:
    """At most ``most`` pieces, all of them at least as frequent as any other one."""
    band = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in pieces.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():  # at most 64 * 8 bands
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    return pieces.where(F.lit(False) if least is None else band >= least)


def count_tokens(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 frequent: int = 200_000) -> DataFrame:
    """The columns ``keep`` of every row with ``n_bytes`` (of the text as UTF-8) and ``n_tokens``.

    Counts are those of the byte-level tokenizer file ``path`` without added
    special tokens; special strings inside a text count as one token. A null
    text counts as an empty one, with 0 tokens. Repeated rows and rows without
    an id are counted one by one. Of the kept columns, those named like a
    result are dropped. ``frequent`` bounds the table that every task gets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = encode_pieces(docs, path, text)
    known = spark.sparkContext.broadcast(
        {row["piece"]: row["tokens"] for row in most_frequent(pieces, frequent).select("piece", "tokens").collect()})
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in ("n_bytes", "n_tokens")]
    rows = docs.select(*kept, F.octet_length(whole).cast("bigint").alias("n_bytes"),
                       F.monotonically_increasing_id().alias("__row"), whole.alias("__text"))
    schema = T.StructType([field for field in rows.schema if field.name != "__text"]) \
        .add("__known", T.LongType()) \
        .add("__rest", T.ArrayType(T.StructType().add("piece", T.StringType()).add("n", T.LongType())))
    folder = fresh_folder(spark, "known-tokens")
    rows.mapInArrow(_sum_known(path, known), schema).write.parquet(folder)
    summed = spark.read.parquet(folder)
    rare = summed.select("__row", F.inline("__rest")).join(pieces.select("piece", "tokens"), "piece") \
        .groupBy("__row").agg(F.sum(F.col("n") * F.col("tokens")).alias("__rare"))
    return summed.join(rare, "__row", "left").select(
        *kept, "n_bytes", (F.col("__known") + F.coalesce("__rare", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, root, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
