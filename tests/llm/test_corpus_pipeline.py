"""The corpus pipeline from raw documents to token shards. All texts are made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

WORDS = {"en": "the cat sat on mat and dog was there with house while rain fell over old town",
         "de": "der hund und die katze sind nicht hier im haus weil regen auf alte stadt"}


def test_copies_benchmark_items_and_empty_texts_go(spark, tmp_path):
    rng = random.Random(4)

    def prose(lang, n=60):
        return " ".join(rng.choices(WORDS[lang].split(), k=n)) + f" number {rng.random()}."

    texts = {i: (prose("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(40)}
    item = "Which small green engine climbed the very steep hill near Dover in March? It was the engine named Percy Oakfield."
    texts[40] = (prose("en") + " " + item + " " + prose("en"), "en")
    texts[41], texts[42], texts[43] = texts[7], (texts[8][0] + " end", "de"), ("12 34 !!", None)
    rows = [(i, text, lang, "one site", len(text)) for i, (text, lang) in texts.items()] + [(44, None, None, None, 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        folder = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(folder)
        docs = spark.read.parquet(folder)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert sorted(kept["language"]) == list(range(43))
    assert sorted(kept["near_duplicates"]) == list(range(41))
    assert sorted(kept["decontamination"]) == list(range(40))
    assert set(kept["mixing"]) <= set(range(40))
    assert sorted(kept["tokens"]) == sorted(kept["mixing"])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in docs.collect():
        assert row["n_tokens"] == len(plain.encode(texts[row["doc_id"]][0], add_special_tokens=False).ids) + 1


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.in_known_language(spark, docs, "").collect()] == [1]
