"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets are
merged first. Then several independent trees look for similar sets: a tree's
root deals the sets into nodes by one minwise token; nodes with few sets are
compared exhaustively, on sketches; larger ones compare every set with one
leader, let go of those that nearly equal it, and branch the others by further
minwise tokens that the node selects. Similar sets follow the same path in
each tree with high probability, and missing each other in all trees is
negligible.

The sketches only propose groups. Every link is confirmed on the full sets of
the group's members, in blocks of bounded size, so the result depends on the
trees only through proposals that all of them missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import small_batches
from tillroll.llm.components import LINK, components, contract
from tillroll.llm.membership import likely_members
from tillroll.llm.shingles import WordHashes, mix, shingle_set
from tillroll.session import fresh_folder, ship_package
from tillroll.sources.tables import read_table

SKETCH = 128
SKETCHED = "id bigint, n_shingles bigint, content binary, roots array<bigint>, sketch binary"


class MinHashes:
    """Minwise hashes of shingle sets: root tokens for the trees, and a sketch that estimates similarity."""

    def __init__(self, trees: int):
        seeds = mix(np.arange(1, 2 * (trees + SKETCH) + 1, dtype=np.uint64))
        self.trees, half = trees, len(seeds) // 2
        self.factors = (seeds[:half] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self.offsets = (seeds[half:] >> np.uint64(32)).astype(np.uint32)

    def of(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        roots = [shingles[(short * f + o).argmin()] for f, o in
                 zip(self.factors[:self.trees], self.offsets[:self.trees])]
        least = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(short), 4096):
            hashed = short[i:i + 4096] * self.factors[self.trees:, None] + self.offsets[self.trees:, None]
            least = np.minimum(least, hashed.min(axis=1))
        return np.array(roots).view(np.int64), (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2").tobytes()


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The batches in small slices, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _sketch(words: int, trees: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhashes = WordHashes(), MinHashes(trees)
        for part in _slices(batches):
            rows = []
            for text in part.column("text"):
                shingles = shingle_set(hashes.of(text.as_py()), words)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             *(minhashes.of(shingles) if len(shingles) else (None, None))))
            made = [pa.array(values, kind) for values, kind in
                    zip(zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *made], ["id", "n_shingles", "content", "roots", "sketch"])

    return sketch


def _alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one == other).mean(axis=1)


def _sketches(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<u2").reshape(-1, SKETCH)


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows again, sorted by ``key``, in frames that never cut the rows of a key apart."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        first = int(np.searchsorted(rest[key].to_numpy(), rest[key].iloc[-1])) if len(rest) else 0
        if first:
            yield rest.iloc[:first]
            rest = rest.iloc[first:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def _compare_small(least: float):
    """Links between all sets of a node whose sketches are alike, each node's contracted."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "node"):
            node, ids, sketches = rows["node"].to_numpy(), rows["id"].to_numpy(), _sketches(rows["sketch"])
            left, right, step = [], [], 1
            while step < len(node) and len(at := np.flatnonzero(node[step:] == node[:-step])):
                at = at[_alike(sketches[at], sketches[at + step]) >= least]
                left.append(ids[at])
                right.append(ids[at + step])
                step += 1
            if left:
                a, b = contract(np.concatenate(left), np.concatenate(right))
                yield pd.DataFrame({"a": a, "b": b})

    return compare


def _propose(sets: DataFrame, similarity: float, small: int, depth: int) -> DataFrame:
    """Links that tie together, directly or through others, all sets that the trees find alike.

    A large node branches by one or two tokens, one over the similarity on
    average, so a similar pair goes on to one child on average. Distances
    between sets add up: if one of two similar sets nearly equals the leader,
    the other is still alike enough to it to be tied to it, so the first can
    leave the node.
    """
    spark = sets.sparkSession
    near = similarity - 0.05
    least = similarity + near - 1 - 0.1
    alike = F.pandas_udf(lambda a, b: pd.Series(_alike(_sketches(a), _sketches(b))), "double")
    roots = sets.select("id", F.posexplode("roots").alias("tree", "token")) \
        .select("id", F.xxhash64("tree", "token").alias("node"))
    level, links = roots, []

    def written(rows: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, f"near-{name}")
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    for left in reversed(range(depth)):
        nodes = written(level.groupBy("node").agg(
            F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", "node"), "id"))["id"].alias("leader"))
            .where("n > 1"), "nodes")
        members = level.join(nodes, "node")
        if level is roots:
            members = members.join(sets.select("id", "sketch"), "id")
        members = written(members, "members")
        links.append(written(
            members.where(F.col("n") <= small).select("node", "id", "sketch").repartition("node")
            .sortWithinPartitions("node").mapInPandas(_compare_small(least), LINK), "links"))
        large = members.where(F.col("n") > small)
        if large.isEmpty():
            break
        leaders = large.where("id = leader").select("node", F.col("sketch").alias("leader_sketch"))
        led = written(large.where("id != leader").join(leaders, "node").select(
            "node", "id", "leader", "sketch", alike("sketch", "leader_sketch").alias("alike")), "led")
        close = F.col("alike") >= least if left else F.lit(True)
        links.append(led.where(close).select(F.col("id").alias("a"), F.col("leader").alias("b")))

        def token(which: int) -> Column:
            place = F.pmod(F.xxhash64("node", F.lit(which)), F.lit(SKETCH)) * 2 + 1
            return F.xxhash64("node", F.lit(which), F.substring("sketch", place.cast("int"), F.lit(2)))

        twice = F.pmod(F.xxhash64("node"), F.lit(1000)) < int(1000 * (1 / similarity - 1))
        level = led.where(F.col("alike") < near).select("id", "sketch", F.explode(
            F.when(twice, F.array(token(0), token(1))).otherwise(F.array(token(0)))).alias("node"))
    return reduce(DataFrame.union, links)


def _confirm(similarity: int):
    """Links between all full sets of a block that are similar enough, contracted."""

    def linked(sets: list[np.ndarray]) -> np.ndarray:
        n, sizes = len(sets), np.array(list(map(len, sets)))
        _, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(often > 1) - 1
        owner, at, both = np.repeat(np.arange(n), sizes), np.where(often[at] > 1, shared[at], -1), np.zeros((n, n))
        order = np.argsort(at, kind="stable")
        owner, at = owner[order], at[order]
        for first in range(0, int(shared[-1]) + 1, 8192):
            low, high = np.searchsorted(at, [first, first + 8192])
            has = np.zeros((n, min(8192, int(shared[-1]) + 1 - first)), np.float32)
            has[owner[low:high], at[low:high] - first] = 1
            both += has @ has.T
        return 100 * both >= similarity * (sizes[:, None] + sizes - both)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "block"):
            left, right = [], []
            for _, block in rows.groupby("block", sort=False):
                block = block.drop_duplicates("id")
                ids = block["id"].to_numpy()
                a, b = np.nonzero(np.triu(linked([np.frombuffer(s, np.uint64) for s in block["shingles"]]), 1))
                a, b = contract(ids[a], ids[b])
                left.append(a)
                right.append(b)
            yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return confirm


def _with_sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in _slices(batches):
            shingles = [shingle_set(hashes.of(text.as_py()), words).tobytes() for text in part.column("text")]
            yield part.drop_columns(["text"]).append_column("shingles", pa.array(shingles, pa.binary()))

    return sets


def _linked_to_leader(similarity: int) -> Callable[[pd.Series, pd.Series], pd.Series]:
    def linked(one: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(one, other):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= similarity * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    return linked


def _exact_links(texts: DataFrame, groups: DataFrame, words: int, similarity: int, block: int) -> DataFrame:
    """The links between similar sets within each proposed group, contracted.

    A group of up to ``block`` sets is one block. In a larger one every set is
    first compared with the group's least; those similar to it are connected
    already, so only the others are compared with the whole group, in blocks.
    """
    spark = texts.sparkSession
    folder, judged = fresh_folder(spark, "near-sets"), fresh_folder(spark, "near-judged")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    maybe = likely_members(groups, "id")
    texts.where(maybe("id")).join(groups.join(sizes, "component"), "id").select("id", "component", "n", "text") \
        .mapInArrow(_with_sets(words), "id bigint, component bigint, n bigint, shingles binary").write.parquet(folder)
    sets = spark.read.parquet(folder)
    large = sets.where(F.col("n") > block)
    leaders = large.where("id = component").select("component", F.col("shingles").alias("leader"))
    similar = F.pandas_udf(_linked_to_leader(similarity), "boolean")
    large.join(leaders, "component").select("id", "component", similar("shingles", "leader").alias("tied")) \
        .write.parquet(judged)
    tied = spark.read.parquet(judged)
    loose = tied.groupBy("component").agg(F.count_if(~F.col("tied")).alias("loose")).where("loose > 0")
    half = max(1, block // 2)

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / half).cast("int")

    def numbers(count: Column) -> Column:
        return F.sequence(F.lit(0), count - 1)

    mine = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    with_all = F.transform(numbers(blocks("loose")), lambda i: F.xxhash64("component", i, mine % blocks("n")))
    with_loose = F.transform(numbers(blocks("n")), lambda i: F.xxhash64("component", (mine % blocks("loose")).cast("int"), i.cast("bigint")))
    spread = large.join(tied.select("id", "tied"), "id").join(loose, "component").select(
        "id", "shingles", F.explode(F.when(F.col("tied"), with_all).otherwise(
            F.array_union(with_all, with_loose))).alias("block"))
    whole = sets.where(F.col("n") <= block).select("id", "shingles", F.xxhash64("component").alias("block"))
    found = whole.union(spread).repartition("block").sortWithinPartitions("block").mapInPandas(_confirm(similarity), LINK)
    return found.union(tied.where("tied AND id != component").select("id", "component"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                    similarity: int = 80, trees: int = 10, small: int = 512, depth: int = 8,
                    block: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``similarity`` percent of their union. ``component_id`` is the least
    id that links lead to; ``kept`` marks the row with that id. Texts without
    words have no set and no links. Ids should be distinct: of different texts
    with one id not all are compared, and a row without id belongs to no
    component and is kept. Other columns of ``docs`` are not read.

    ``trees`` sets the recall, ``small`` is the size up to which a node is
    compared exhaustively, ``depth`` how often larger ones branch before their
    sets are all proposed as one group, and ``block`` how many full sets a
    task holds at once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    sketched, distinct = fresh_folder(spark, "near-sketches"), fresh_folder(spark, "near-distinct")
    with small_batches(spark):
        texts.where("id IS NOT NULL").mapInArrow(_sketch(words, trees), SKETCHED).write.parquet(sketched)
    rows = spark.read.parquet(sketched)
    rows.where("n_shingles > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.first("roots").alias("roots"), F.first("sketch").alias("sketch")) \
        .write.parquet(distinct)
    sets = spark.read.parquet(distinct)
    proposed = _propose(sets.select("id", "roots", "sketch"), similarity / 100, small, depth)
    with small_batches(spark):
        ties = components(_exact_links(texts, components(proposed), words, similarity, block))
    placed = sets.select("content", "id").join(ties, "id", "left") \
        .select("content", F.coalesce("component", "id").alias("component"))
    judged = rows.select("id", "n_shingles", "content").join(placed, "content", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    nameless = texts.where("id IS NULL").select(
        F.col("id").alias("doc_id"), F.lit(None).cast("bigint").alias("n_shingles"), F.col("id").alias("component_id"))
    return judged.union(nameless).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **how) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the least id.

    Rows without id and rows with equal ids are compared like all others. Of
    several rows with a group's least id one stays, and a row without id stays
    only where no row of its group has one.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "near-rows")
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    groups = near_duplicates(rows, doc_id="__row", **how).select(F.col("doc_id").alias("__row"), F.col("component_id").alias("__group"))
    order = F.struct(F.col("__id").isNull().alias("nameless"), "__id", "__row")
    kept = rows.select("__row", F.col(doc_id).alias("__id")).join(groups, "__row") \
        .groupBy("__group").agg(F.min(order)["__row"].alias("__row"))
    return rows.join(kept, "__row", "left_semi").drop("__row")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, similarity=85)
