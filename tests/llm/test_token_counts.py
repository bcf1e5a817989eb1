"""Token counts against the tokenizer's own output on whole texts. The texts are made up for the test."""

import os

import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_counts import count_tokens, encode_pieces, most_frequent

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n\n  end", "It's they'll, WE'RE 'style' don''t", "a  b\t\tc \n d   ", "naïve — 語語 🙂🙂 ½²① ٣٤",
         "x" * 50_000, "wait <|endoftext|>", "  <|endoftext|>  <|endoftext|><|endoftext", "été́    हिन्दी",
         "new letters ࢏՘ \U00016105 Ᲊx 1\U0001ccf0", "same words", "same words", "\u0000 nul \x1f"]


@pytest.mark.parametrize("frequent", [0, 12, 200_000])
def test_counts_equal_whole_text_encoding(spark, frequent):
    rows = [(i // 2 or None, t, 1, 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_Tokens int, other int").repartition(3)
    found = count_tokens(docs, TOKENIZER, keep=("doc_id", "N_Tokens", "other"), frequent=frequent)
    assert found.columns == ["doc_id", "other", "n_bytes", "n_tokens"]
    plain = Tokenizer.from_file(TOKENIZER)
    expected = [(i // 2 or None, 2, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(TEXTS)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_each_pre_token_is_encoded_once(spark):
    docs = spark.createDataFrame([("a b a b a",), ("a c",)], "text string").repartition(2)
    pieces = encode_pieces(docs, TOKENIZER)
    assert {(r["piece"], r["n"]) for r in pieces.collect()} == {("a", 2), (" a", 2), (" b", 2), (" c", 1)}
    assert {r["piece"] for r in most_frequent(pieces, 3).collect()} == {"a", " a", " b"}
    assert most_frequent(pieces, 2).count() == 0


def test_no_documents(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).count() == 0


def test_other_kinds_of_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    with pytest.raises(Exception, match="not a plain byte-level tokenizer"):
        count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count()
