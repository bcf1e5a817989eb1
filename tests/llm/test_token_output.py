"""Token shards read back against the tokenizer's own output. The texts are made up for the test."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.token_output import Encoder, qualified, read_tokens, write_tokens
from tillroll.llm.wavelet import WaveletMatrix

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " \n ", "The end.\nthe END of\tit's", "a\x01b \x01", "É é Σας ΣΑΣ", "x" * 5000, "naïve*** 12,5 — 語 🙂",
         "<|endoftext|> word", "same", "same"]


def test_encoder_equals_encoding_whole_texts():
    plain = Tokenizer.from_file(TOKENIZER)
    for texts in (TEXTS, [t for t in TEXTS if not t or "\x01" not in t]):
        ids, sizes = Encoder(TOKENIZER).encode([text or "" for text in texts])
        expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_shards_hold_all_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(100 - i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x")],
                                 "doc_id bigint, text string, start string").repartition(3)
    for shard_tokens in (1, 1_000_000):
        found = read_tokens(write_tokens(docs, TOKENIZER, str(tmp_path / str(shard_tokens)), shard_tokens=shard_tokens))
        plain, start = Tokenizer.from_file(TOKENIZER), 0
        for row in sorted(found.collect(), key=lambda r: r["start"]):
            text = "no id" if row["doc_id"] is None else TEXTS[100 - row["doc_id"]]
            ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
            start += len(ids)
        assert found.count() == len(TEXTS) + 1
    assert read_tokens(write_tokens(docs.limit(0), TOKENIZER, str(tmp_path / "none"))).count() == 0


def test_folder_without_scheme_is_on_the_default_file_system(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert qualified(spark, "/work/tokens") == "file:/work/tokens"
    conf.set("fs.viewfs.mounttable.cluster.link./work", tmp_path.as_uri())
    conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert qualified(spark, "/work/tokens") == "viewfs://cluster/work/tokens"
        assert qualified(spark, "file:/work/tokens") == "file:/work/tokens"
    finally:
        conf.set("fs.defaultFS", before)


def test_wavelet_matrix_answers_from_the_planes():
    ids = np.random.default_rng(1).zipf(1.3, 20_000) % 3_000
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    for at in (0, 511, 512, 19_999):
        token = int(ids[at])
        where = np.flatnonzero(ids == token)
        assert matrix.access(at) == token
        assert matrix.count(token, 100, 15_000) == ((where >= 100) & (where < 15_000)).sum()
        assert [matrix.find(token, i) for i in (0, len(where) - 1, len(where))] == [where[0], where[-1], -1]
    assert WaveletMatrix.build(ids[:0]).decode().size == 0
