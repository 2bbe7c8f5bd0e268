"""Token counts against the tokenizers library, on texts made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from keyline.llm import token_counts
from keyline.llm.token_counts import CountingTransducer, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", "a", "'", "'r", "'rr're", "it's John's don't they're we've I'll I'd ''s !'s 's's 'rest 'llama 'S 'RE", " 's", "a'b'c'd'e",
    "İstanbul ΣΑΣ ß ﬁ \x1c\x1dabc\x85x y\xa0z \x00", "é äx ́", "日本語の文章です。これは、テスト" * 30, "٣٤ ½ ² Ⅷ 1234",
    "<|endoftext|>a<|startoftext|> <|endoftex", "a" * 30_000, "👨‍👩‍👧 !!!???", "ǅ ŉ ſ's 'ſ 힣가",
]


@pytest.fixture(scope="module")
def library():
    return lambda texts: [len(found.ids) for found in
                          Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(library, monkeypatch):
    source = random.Random(1)
    texts = ODD + ["".join(source.choice("abrevslldtm'' 1!.é́ABΣ-日<|>\n") for _ in range(source.randrange(600)))
                   for _ in range(500)]
    want = library(texts)
    assert CountingTransducer(PATH).count(texts).tolist() == want
    # Chunks of a few characters, mostly without a place to settle, and slices within a text.
    monkeypatch.setattr(token_counts, "CHUNK", 3)
    monkeypatch.setattr(token_counts, "SLICE", 1000)
    monkeypatch.setattr(token_counts, "MOST_STATES", 100)
    small = CountingTransducer(PATH)
    for start in range(0, len(texts), 100):
        assert small.count(texts[start:start + 100]).tolist() == want[start:start + 100]


def test_counts_of_odd_rows(spark, library):
    megabyte = "some words, and more of them. " * 40_000
    rows = [(1, None, 7), (2, "", 7), (3, "Two words", 7), (3, "Two words", 7), (None, megabyte, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = count_tokens(docs, PATH).collect()
    assert [row["n_tokens"] for row in got] == [0, 0, 2, 2, *library([megabyte])]
    assert count_tokens(docs.limit(0), PATH).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        CountingTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
