"""Token counts and ids against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from baristat.llm import bpe, merges, token_counts
from baristat.llm.jobs import token_digests
from baristat.llm.merges import Merges, tokenizer_text

COUNTING, ENCODING = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = [
    "", " ", "\n\n  x", "I'm we'll DON'T 'S", "ΑΣ ΟΔΟΣ Σ", "é ñ 가", "İstanbul ǅ ß ẞ", "a b c　d\u0085e",
    "<|endoftext|>", "a <|endoftext|> b<|startoftext|><|endoftext|", "<|ENDOFTEXT|> <|endof", "12345 ½ ٣٤ Ⅷ", "日本語のテキスト 한국어", "👩‍👩‍👧 🇩🇪 \U000e0001",
    "\x00\x01\x1c\x1d\x1e\x1f\x7f", "a\x1cb \x1f c", "​﻿᠎", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "!!!!!!??!?!?!......,,,", "snake_case_name(x)[0] += 1;\r\n\treturn",
    "x" * 5000 + " " + "ab" * 3000, "  leading and trailing   ", "don’t “quote” – dash…",
]
texts = st.one_of(
    st.text(max_size=60),
    st.text(alphabet="abest ing'TION<|endoftxr>\n\té12.,!", max_size=80),
    st.lists(st.sampled_from([*ODD[:14], "the", "tion", " ", "<|", "|>", "'s"]), max_size=8).map("".join),
)


@pytest.fixture(scope="module")
def libraries():
    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (COUNTING, ENCODING)}


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(tokenizer_text(COUNTING))


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe(tokenizer_text(ENCODING))


def check_count(counter, library, text):
    expected = len(library.encode(text, add_special_tokens=False).ids)
    assert counter.count(text) == expected
    assert counter.count(text, chunk_chars=3) == expected
    assert counter.count(text, chunk_chars=17) == expected


def check_ids(codec, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    ids = codec.encode(text)
    assert ids.tolist() == expected
    assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(counter, codec, libraries, text):
    check_ids(codec, libraries[ENCODING], text)
    check_count(counter, libraries[COUNTING], text)


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_any_text(counter, codec, libraries, text):
    check_ids(codec, libraries[ENCODING], text)
    check_count(counter, libraries[COUNTING], text)


def test_a_word_that_is_one_token_needs_no_test_of_pairs(monkeypatch, libraries):
    tested = []
    never_merged = Merges._never_merged
    monkeypatch.setattr(Merges, "_never_merged", lambda self, *pair: tested.append(pair) or never_merged(self, *pair))
    codec = bpe.ByteBpe(tokenizer_text(ENCODING))
    check_ids(codec, libraries[ENCODING], " international government")
    assert not tested
    check_ids(codec, libraries[ENCODING], " internationalgovernment")
    assert tested


def test_long_words_are_encoded_alike(monkeypatch, libraries):
    monkeypatch.setattr(bpe, "LONG_WORD", 0)
    codec = bpe.ByteBpe(tokenizer_text(ENCODING))
    for text in [*ODD, " internationalgovernment antidisestablishmentarianism unbelievablythorough"]:
        check_ids(codec, libraries[ENCODING], text)


def test_memo_keeps_first_and_recent_results(monkeypatch):
    monkeypatch.setattr(merges, "MEMO_LIMIT", 3)
    asked = []
    memo = merges.Memo(lambda word: asked.append(word) or word.upper())
    for word in "a b c d e f g a b c g d".split() + ["x" * 64] * 2:
        assert memo[word] == word.upper()
    assert asked == [*"abcdefgd", "x" * 64, "x" * 64]
    assert list(memo) == [*"abcgd"]


def test_whole_table(spark, sample_dir, libraries):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select("text").union(spark.createDataFrame([(None,), ("",)], "text string"))
    text = F.col("text")
    ids = bpe.bpe_ids(spark, text, ENCODING)
    rows = docs.select("text", token_counts.token_count(spark, text, COUNTING).alias("n"), ids.alias("ids")).withColumn(
        "back", bpe.bpe_text(spark, F.col("ids"), ENCODING)
    ).withColumn("both", bpe.bpe_round_trip(spark, text, ENCODING))
    for row in rows.collect():
        text = row["text"] or ""
        assert row["n"] == len(libraries[COUNTING].encode(text, add_special_tokens=False).ids)
        assert row["ids"] == libraries[ENCODING].encode(text, add_special_tokens=False).ids
        assert row["back"] == text
        assert row["both"].asDict() == {"ids": row["ids"], "decoded": text}


def test_round_trip_takes_one_python_step(spark, sample_dir):
    plan = token_digests(spark.read.parquet(f"{sample_dir}/documents.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
