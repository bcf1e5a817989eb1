"""Token ids of a corpus in compressed binary shards.

Documents are put in ascending id order over the cluster's tasks, encoded with
a public tokenizer, and written as shards: one file each, holding a table of
its documents and a wavelet matrix of their tokens, all compressed. A
manifest, written by Spark when all tasks have succeeded, names the files that
count; files of failed or repeated attempts have other names and are ignored.

File layout: the marker ``TRWM0001``; the length of the header as 8 bytes,
little-endian; the header as JSON (token count, and for each plane its zeros
and compressed size, and the size of the document table); the document table
(an Arrow stream with ``doc_id`` and ``n_tokens``); the planes. The table and
the planes are compressed with zstandard.
"""

from __future__ import annotations

import io
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.wavelet import Plane, WaveletMatrix
from tillroll.session import fresh_folder, ship_package
from tillroll.sources.tables import read_table

MARKER = b"TRWM0001"
MANIFEST = "path string, task int, part int, n_docs bigint, n_tokens bigint"


def write_shard(path: str, docs: pa.Table, ids: np.ndarray) -> None:
    """Writes one shard file; ``docs`` has ``doc_id`` and ``n_tokens`` for each document in order."""
    pack = zstandard.ZstdCompressor(level=1).compress
    matrix = WaveletMatrix.build(ids)
    table = io.BytesIO()
    with pa.ipc.new_stream(table, docs.schema) as stream:
        stream.write_table(docs)
    parts = [pack(table.getvalue())] + [pack(plane.bits.tobytes()) for plane in matrix.planes]
    header = json.dumps({"size": len(ids), "zeros": [plane.zeros for plane in matrix.planes],
                         "bytes": [len(part) for part in parts]}).encode()
    store, name = _store(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(name) as out:
        out.write(MARKER + len(header).to_bytes(8, "little") + header)
        for part in parts:
            out.write(part)


def read_shard(path: str) -> tuple[pa.Table, WaveletMatrix]:
    """The document table and the tokens of one shard file."""
    store, name = _store(path)
    with store.open_input_stream(name) as source:
        if source.read(len(MARKER)) != MARKER:
            raise ValueError(f"{path} is not a token shard")
        header = json.loads(source.read(int.from_bytes(source.read(8), "little")))
        unpack = zstandard.ZstdDecompressor().decompress
        parts = [unpack(source.read(size)) for size in header["bytes"]]
    planes = [Plane(np.frombuffer(part, np.uint8), header["size"], zeros)
              for part, zeros in zip(parts[1:], header["zeros"])]
    return pa.ipc.open_stream(parts[0]).read_all(), WaveletMatrix(planes, header["size"])


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (pyarrow.fs.LocalFileSystem(), path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark resolves it: without a scheme, the cluster's default one."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(place).toString()


class Encoder:
    """Encodes texts, remembering the ids of chunks between blanks.

    The tokenizer must never join characters across a blank or a line break,
    which holds for tokenizers that split off white space and drop it. New
    chunks are encoded many at a time, with a mark between them.
    """

    MARK, AT_ONCE = "\x01", 200

    def __init__(self, tokenizer: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_file(tokenizer), keep
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self._empty()

    def _empty(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, sizes.sum()), sizes

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks one after another, and the number of ids of each."""
        between = f" {self.MARK} "
        ids, _ = self._encode([between.join([*chunks[i:i + self.AT_ONCE], ""])
                               for i in range(0, len(chunks), self.AT_ONCE)])
        ends = np.flatnonzero(ids == self.mark[0])
        if len(self.mark) != 1 or len(ends) != len(chunks):  # the mark stands in a chunk too
            return self._encode(chunks)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.place) > self.keep:
            self._empty()
        new = list(set().union(*split) - self.place.keys())
        if new:
            ids, sizes = self._encode_chunks(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + sizes.cumsum()])
        many = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, many.sum())
        first = self.ends[at]
        sizes = self.ends[at + 1] - first
        ends = sizes.cumsum()
        ids = self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[many.cumsum() - 1], prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer)


def _write(tokenizer: str, end_id: int, folder: str, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), _encoder(tokenizer)
        parts = 0
        keys, counts, tokens, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            path = f"{folder}/shards/{task.partitionId():06d}-{parts:04d}-{task.taskAttemptId()}.trwm"
            n_tokens = np.concatenate(counts)
            write_shard(path, pa.table({"doc_id": pa.concat_arrays(keys), "n_tokens": n_tokens}),
                        np.concatenate(tokens))
            return pa.RecordBatch.from_pydict({
                "path": [path], "task": pa.array([task.partitionId()], pa.int32()), "part": pa.array([parts], pa.int32()),
                "n_docs": [len(n_tokens)], "n_tokens": [held]})

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                ids, sizes = encoder.encode([text or "" for text in some.column(1).to_pylist()])
                tokens.append(np.insert(ids, sizes.cumsum(), end_id))
                counts.append(sizes + 1)
                keys.append(some.column(0))
                held += len(tokens[-1])
                if held >= shard_tokens:
                    yield shard()
                    parts += 1
                    keys, counts, tokens, held = [], [], [], 0
        if held:
            yield shard()

    return write


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, text: str = "text", doc_id: str = "doc_id",
                 end_id: int = 1, shard_tokens: int = 2_000_000) -> DataFrame:
    """Writes the token shards of ``docs`` below ``folder`` and returns their manifest.

    ``tokenizer`` is the path of a tokenizer file of the tokenizers library.
    A null text is encoded as an empty one. Rows with equal ids are all
    written, one after another; a null id comes first. Each row of the
    manifest is one file; ``start`` counts the tokens in the files before it.
    A shard is closed at the end of the group of documents in which it
    reaches ``shard_tokens``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified(spark, folder)
    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_write(tokenizer, end_id, folder, shard_tokens), MANIFEST) \
        .write.parquet(f"{folder}/manifest")
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest") \
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch["path"], batch["start"]):
            docs, matrix = read_shard(path)
            ids = matrix.decode().astype("<u4")
            sizes = docs["n_tokens"].to_numpy()
            ends = sizes.cumsum()
            yield pd.DataFrame({
                "doc_id": docs["doc_id"].to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get),
                "start": start + ends - sizes, "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(ids[end - size:end]) for size, end in zip(sizes, ends)]})


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Per document, from the shard files: its place and length in the token sequence and a checksum of its ids."""
    files = manifest.count()
    return manifest.select("path", "start").repartition(max(1, min(files, 10_000))) \
        .mapInPandas(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Writes the tokens of ``docs`` in a new folder and returns what the files hold for each document."""
    folder = fresh_folder(docs.sparkSession, "tokens")
    return read_tokens(write_tokens(docs, default_tokenizer(), folder))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the corpus's token shards."""
    return encode_documents(read_table(spark, root, "documents"))
