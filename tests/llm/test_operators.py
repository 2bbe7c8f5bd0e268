"""Corpus operators on small made-up rows with nulls, ties, repeated rows, empty texts and clashing columns."""

import os
import random
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyline.llm import (chat_format, encoding, exact_dedup, line_dedup, mixing, nearest, ngram_join, packing, secrets,
                         token_files, toxicity)
from keyline.llm.components import connected_components
from keyline.llm.encoding import text_encoder

SCHEMA = "doc_id long, text string, source string, size int, node string"
LONG = " ".join(f"word{k % 977}" for k in range(6000))
TEXTS = ["One two three four five six seven", "one two three four five six seven", "", None, "a", LONG, LONG + " end",
         "one two three four five six seven", "line a\nline b\nline c\nown end", "first\nline a\nline b\n line c \nlast"]
BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, [None, "b", "a"][k % 3], k, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


def test_exact_duplicates(docs):
    got = {row["doc_id"]: row for row in exact_dedup.exact_duplicates(docs).collect()}
    assert (got[1]["keep_id"], got[1]["group_size"], got[1]["kept"]) == (7, 3, False)
    assert (got[3]["keep_id"], got[2]["keep_id"], got[0]["keep_id"]) == (3, 3, 0)
    gone = exact_dedup.exact_duplicates(docs, withdrawn=docs.where("doc_id = 1"))
    assert {row["doc_id"] for row in gone.where("NOT kept").collect()} == {1, 2, 7}


def test_digest_index_grows_and_deletes():
    index, digests = exact_dedup.DigestIndex(2), [random.Random(k).randbytes(32) for k in range(3000)]
    for k, digest in enumerate(digests):
        assert index.find(digest) is None
        index.insert(digest, k, 1)
    assert all(index.find(digest)[1] == k for k, digest in enumerate(digests))
    assert all(index.delete(digest) for digest in digests[::2]) and not index.delete(digests[0])
    assert [index.find(digest) is None for digest in digests] == [k % 2 == 0 for k in range(3000)]


def test_near_duplicates_equal_brute_force(spark):
    source = random.Random(4)
    base = [f"w{source.randrange(400)}" for _ in range(160)]
    texts = [""]
    for _ in range(90):  # copies of copies, so that chains of links form
        words = (source.choice(texts[1:]).split() if len(texts) > 1 and source.random() < 0.7 else list(base))
        for _ in range(source.randrange(4)):
            words[source.randrange(len(words))] = f"w{source.randrange(400)}"
        texts.append(" ".join(words[:source.choice([160, 160, 155, 12, 2])]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, similarity in ((3, ngram_join.Similarity(90, 100)), (5, ngram_join.Similarity(80, 100))):
        sets, smallest = [], list(range(len(texts)))
        for text in texts:
            words = text.split()
            sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
        for _ in texts:
            for a, one in enumerate(sets):
                for b in range(a):
                    if similarity.links(len(one & sets[b]), len(one | sets[b])):
                        smallest[a] = smallest[b] = min(smallest[a], smallest[b])
            if len({smallest[k] for k in smallest}) == len(set(smallest)):
                break
        got = {row["doc_id"]: (row["n_shingles"], row["component_id"])
               for row in ngram_join.near_duplicates(rows, size, similarity).collect()}
        assert got == {k: (len(one), smallest[k]) for k, one in enumerate(sets)}


def test_components_of_chains_and_random_links(spark):
    source = random.Random(5)
    links = [(k, k + 1) for k in range(40)] + [(100 + source.randrange(60), 100 + source.randrange(60)) for _ in range(40)]
    smallest = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(smallest.items())


def test_encoder_equals_whole_texts():
    # Made-up words of letters, marks and punctuation whose spelling a vocabulary changes.
    source = random.Random(1)
    signs = ["a", "B", "é", "'s", "'", ".", ",", "!!", " ", "\n", "1", "Σ", "İ", "e\u0301", "\u0958", "²", "_", "中", "…"]
    texts = ["".join(source.choices(signs, k=source.randrange(25))) for _ in range(4000)]
    texts += ["see <|endoftext|> here", "<|startoftext|>a b<|endoftext|>", "a <|endoftex b"]
    for path in (BYTES, WORDS):
        whole = Tokenizer.from_file(path)
        expected = [np.array(one.ids, "<u4").tobytes() for one in whole.encode_batch(texts, add_special_tokens=False)]
        assert text_encoder(path).encode(texts) == expected


def test_encoder_remembers_words_without_their_punctuation(monkeypatch):
    # Made-up words of all Latin-1 letters; so few are remembered that the encoder forgets them between calls.
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 300)
    source, letters = random.Random(2), [chr(k) for k in range(0x41, 0x100) if chr(k).isalpha()]
    words = ["".join(source.choices(letters, k=source.randrange(1, 9))) for _ in range(400)]
    texts = [" ".join(source.choice(words) + source.choice(["", ".", ",", "!?"]) for _ in range(40)) + "\nend"
             for _ in range(60)]
    for path in (BYTES, WORDS):
        whole, encoder = Tokenizer.from_file(path), encoding.TextEncoder(path)
        for at in range(0, len(texts), 5):
            expected = whole.encode_batch(texts[at:at + 5], add_special_tokens=False)
            assert encoder.encode(texts[at:at + 5]) == [np.array(one.ids, "<u4").tobytes() for one in expected]
            assert len(encoder.words) <= 300 and not any(word[-1:] in (".", ",") and len(word) > 1 for word in encoder.words)


def test_repeated_lines(docs):
    got = {row["doc_id"]: row for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[9]["text"] == "first\nlast" and got[9]["removed_lines"] == 3
    assert got[8]["text"] == TEXTS[8] and got[3]["text"] is None and got[5]["text"] == LONG


def test_repeated_passages_inside_lines(spark):
    # Made-up sentences: seven of 9 words, one of 60, and a short one that many texts may share.
    short = [f"Sentence {k} has " + " ".join(f"w{k}x{n}" for n in range(6)) + "." for k in range(7)]
    long, name = "Long " + " ".join(f"v{n}" for n in range(59)) + ".", "U. S. A. is here."
    texts = [" ".join(short), long + " Tail one.", f"{name} One.", f"Own start. {' '.join(short)} Own end.\nNext line.",
             f"Before.\n{long} Tail one.\nAfter.", f"{name} Two.", f"New words.\n{' '.join(short[:4])} More words."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: (row["text"], row["removed_lines"]) for row in line_dedup.remove_repeated_lines(rows).collect()}
    assert got == {k: (text, 0) for k, text in enumerate(texts)} | {
        3: ("Own start. Own end.\nNext line.", 1), 4: ("Before.\nAfter.", 1)}


def test_mix_reaches_its_targets(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(1 + id % 50))").alias("text"),
                                    F.expr("concat('s', id % 7)").alias("source"))
    taken = mixing.copies_taken(many).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size")).collect()
    assert all(abs(row["taken"] - row["target"]) < 0.02 * row["target"] for row in taken)
    assert abs(sum(row["target"] for row in taken) / sum(row["sum(size)"] for row in taken) - 1.5) < 1e-9
    assert mixing.mixed(docs).columns == docs.columns


def test_token_files_round_trip(docs, spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs, path, BYTES)
    whole, start = Tokenizer.from_file(BYTES), 0
    for row in token_files.read_token_files(spark, path).orderBy("start").collect():
        ids = [*whole.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_document(spark, path, 4).tolist() == [*whole.encode("a").ids, 0]


def test_packing_places_every_piece_once(docs):
    pieces = packing.pack_documents(docs, WORDS).toPandas()
    assert len(pieces[pieces.doc_id == 1]) == 2 and pieces.length.max() == 2048
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 2048


def test_conversations_read_back(spark):
    # Made-up turns with markers and escapes in their texts.
    turns = [(1, 0, "user", "<|end|>\n\\b|"), (1, 1, "assistant", "<|+|>x"), (1, 2, "assistant", "\\l<é"), (2, 0, None, None)]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {row["conv_id"]: row for row in out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
            chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(turn) for turn in read[1]["turns"]] == [turn[2:] for turn in turns[:3]]
    assert read[1]["trained"] == "<|+|>x\\l<é" and [tuple(turn) for turn in read[2]["turns"]] == [("", "")]


def test_secrets(spark):
    # Made-up credentials.
    texts = ["é password = 'abc', TOKEN:abcdefg", "AKIA" + "A1" * 8, "x 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", None,
             "k " + "Zx8Kq2LmV0pTn5RyB7wGd3JhC6sFa1Eu9QoXi4Nz", "k " + "Ab1" * 14]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: [(one["kind"], one["start"], one["end"]) for one in row["secrets"]]
           for row in secrets.find_secrets(rows).collect()}
    assert got == {0: [("assign", 20, 33)], 1: [("access", 0, 20)], 2: [("hex", 2, 42), ("random", 2, 42)], 3: [],
                   4: [("random", 2, 42)], 5: []}


def test_random_keys_of_one_case(spark):
    # Made-up keys: lower case, upper case with 0, 1, 8 and 9, and a UUID; then a name, a date and hyphens, which are none.
    keys = ["q7x2m9vk4tz8w1hc5rj0bn3yd6gp", "Q7X2M9VK4TZ8W1HC5RJ0BN3YD6GP", "3f8a1c5e-9b27-4d60-a4f1-7ce2085bd936",
            "internationalisationsettings2", "2021-03-04-2021-03-05a", "a1------------------------"]
    rows = spark.createDataFrame([(k, f"see {key} here") for k, key in enumerate(keys)], "doc_id long, text string")
    got = {row["doc_id"]: [(one["kind"], one["start"], one["end"]) for one in row["secrets"]]
           for row in secrets.find_secrets(rows).collect()}
    assert got == {k: [("random", 4, 4 + len(key))] if k < 3 else [] for k, key in enumerate(keys)}


def test_toxicity_learns_parts_of_words(spark):
    source = random.Random(2)
    word = lambda: "".join(source.choice("abcdefgh") for _ in range(6))
    rows = [(k, " ".join([word() for _ in range(30)] + ["zorkly" + word()] * (k % 2)), k % 2) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 300"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(row["toxicity"] >= 0.5) == row["toxic"] for row in scored]) > 0.9


def test_toxicity_finds_most_toxic_texts_with_few_labels(spark):
    # Words made up for the test; one in eight texts is toxic, by two words of many.
    source = random.Random(7)
    common = ["".join(source.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    rows = [(k, " ".join(source.sample(common, 40) + (["zorkly", "vexmor"] if k % 8 == 0 else [])), int(k % 8 == 0))
            for k in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 800"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 800"), model).collect()
    found = [row["toxic"] for row in scored if row["toxicity"] >= toxicity.THRESHOLD]
    assert sum(found) >= 85 and sum(found) >= 0.8 * len(found)


def test_passages_equal_a_search_of_all_windows(spark):
    # Sentences made up for the test, each a line of its own; some stretches are copied between documents.
    source = random.Random(9)
    texts = []
    for _ in range(40):
        lines = [f"Line {source.randrange(10 ** 6)} ends." for _ in range(source.randrange(12))]
        if texts and source.random() < 0.7:
            other = source.choice(texts)
            at = source.randrange(len(other) + 1)
            lines[source.randrange(len(lines) + 1):0] = other[at:at + source.randrange(7)]
        texts.append(lines)
    seen, want = set(), []
    for lines in texts:
        covered = set()
        for k in range(len(lines) - 2):
            if tuple(lines[k:k + 3]) in seen:
                covered |= {k, k + 1, k + 2}
            seen.add(tuple(lines[k:k + 3]))
        want.append("\n".join(line for k, line in enumerate(lines) if k not in covered))
    rows = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(texts)], "doc_id long, text string")
    got = {row["doc_id"]: row["text"].strip("\n") for row in line_dedup.remove_repeated_lines(rows).collect()}
    assert [got[k] for k in range(40)] == want


def test_neighbours_of_odd_vectors(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)] + [(100, [float("nan"), 1.0]), (101, None), (102, [0.0, 0.0]), (103, [2.0, 1.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 2)
    got = [row["vec_id"] for row in found.orderBy("rank").collect()]
    assert got == [103, 1, 3, 0, 4, 5, 6, 7, 8, 9]


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    assert exact_dedup.exact_duplicates(none).isEmpty() and ngram_join.near_duplicates(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty() and mixing.mixed(none).isEmpty()
    assert packing.pack_documents(none, WORDS).isEmpty() and secrets.find_secrets(none).isEmpty()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(none, path, BYTES)
    assert token_files.read_token_files(spark, path).isEmpty()


def test_document_copies_equal_their_sql(spark, tables):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
        expected = sorted(db.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.document_copies(spark, tables).collect())) == expected
