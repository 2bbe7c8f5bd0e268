"""Toxicity scores from character n-gram embeddings averaged into a linear softmax.

A text is the bag of its words' n-grams of three to five bytes, hashed to rows of one embedding table.  The
mean of those rows feeds a softmax over the two labels; table and softmax are trained together.  A word that
training never saw, such as a misspelling, is scored by the n-grams it shares with words that it did see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents, staged

HASH_BITS = 18
DIMENSIONS = 8
#: Most labelled documents of each label that training reads; scoring reads every document.
TRAINING_DOCUMENTS = 3000
#: Most n-gram table rows of all training documents together, and the parts in which the driver fetches them.
TRAINING_ENTRIES, PARTS = 32_000_000, 16
#: Most epochs, and epochs without a better loss after which training stops.
EPOCHS, PATIENCE = 40, 2
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
#: Bytes scored in one step, so that a very long text needs no more memory than a short one.
STEP_BYTES = 1 << 20

# Lower-case letters and other bytes stay; white space and ASCII punctuation end a word.
_BYTES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint32)
_BYTES[128:] = np.arange(128, 256)
_FACTOR, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def ngram_rows(data: bytes) -> Iterator[np.ndarray]:
    """Table rows of the n-grams of one size after the other; those across two words are left out."""
    codes = _BYTES[np.frombuffer(data, np.uint8)]
    hashed, inside = codes, None
    for size in (2, 3, 4, 5):
        if len(codes) < size:
            return
        if size > 2:  # word ends may only be at either end of an n-gram
            middle = codes[size - 2:len(codes) - 1] != 0
            inside = middle if inside is None else inside[:-1] & middle
        hashed = hashed[:-1] * _FACTOR + codes[size - 1:]
        if size > 2:
            yield ((hashed[inside] + np.uint32(size)) * _MIX) >> np.uint32(32 - HASH_BITS)


def _steps(text: str) -> Iterator[bytes]:
    data = (" " + text + " ").encode()
    for start in range(0, len(data), STEP_BYTES):
        yield data[max(0, start - 4):start + STEP_BYTES]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, shares = [], []
        for text in batch["text"].to_pylist():
            counts = np.zeros(1 << HASH_BITS, np.float32)
            for data in _steps(text):
                for found in ngram_rows(data):
                    counts += np.bincount(found, minlength=1 << HASH_BITS)
            used = np.flatnonzero(counts)
            rows.append(used.astype("<i4").tobytes())
            shares.append((counts[used] / max(1.0, counts.sum())).astype("<f4").tobytes())
        yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(rows, pa.binary()), pa.array(shares, pa.binary())],
                              names=["doc_id", "label", "rows", "shares"])


@dataclass
class ToxicityModel:
    """Embedding table and softmax, folded into one weight for each table row."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        total, count = 0.0, 0
        for data in _steps(text):
            for found in ngram_rows(data):
                total += float(self.weights[found].sum(dtype=np.float64))
                count += len(found)
        return float(1 / (1 + np.exp(-(self.bias + total / max(1, count)))))


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make logits fit labels best, by Newton's method, drawn a little towards no change."""
    values = np.array([1.0, 0.0])
    inputs = np.stack([logits, np.ones_like(logits)], 1)
    for _ in range(30):
        chances = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (chances - labels) + (values - [1.0, 0.0])
        curve = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + np.eye(2)
        values = values - np.linalg.solve(curve, slope)
    return max(float(values[0]), 0.0), float(values[1])


def fit(bags: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 5, epochs: int = EPOCHS) -> ToxicityModel:
    """Train the table and the softmax on (label, rows, shares) by Adagrad over small batches.

    A fifth of each label's bags is kept aside.  Training stops when their loss has not fallen for ``PATIENCE`` epochs, or
    after ``epochs``; the best state is taken, and its scores are calibrated on them.
    """
    if not bags:
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full(part.shape, 1e-6, np.float32) for part in (table, softmax, bias)]
    every = np.array([label for label, _, _ in bags])
    aside = np.concatenate([random.permutation(np.flatnonzero(every == label))[::5] for label in (0, 1)])
    kept = np.setdiff1d(np.arange(len(bags)), aside)
    if min((every[kept] == 1).sum(), (every[kept] == 0).sum(), (every[aside] == 1).sum()) == 0:
        aside, kept = kept[:0], np.arange(len(bags))

    def step(part: np.ndarray, past: np.ndarray, gradient: np.ndarray, at=slice(None), rate: float = 0.5) -> None:
        past[at] += gradient ** 2
        part[at] -= rate * gradient / np.sqrt(past[at])

    best, waited = (np.inf, ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 0.0), None), 0
    for _ in range(epochs):
        order = random.permutation(kept)
        for start in range(0, len(order), 32):
            batch = [bags[k] for k in order[start:start + 32]]
            labels = np.array([label for label, _, _ in batch])
            means = np.stack([shares @ table[rows] for _, rows, shares in batch])
            logits = means @ softmax + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            errors = (chances - np.eye(2, dtype=np.float32)[labels]) / len(batch)
            # With two labels, all rows are pulled along the difference of the softmax's columns.
            pull = np.bincount(np.concatenate([rows for _, rows, _ in batch]), np.concatenate(
                [shares * errors[k, 1] for k, (_, _, shares) in enumerate(batch)]), 1 << HASH_BITS)
            at = np.flatnonzero(pull)
            gradient = np.outer(pull[at], softmax[:, 1] - softmax[:, 0]).astype(np.float32)
            step(softmax, seen[1], means.T @ errors)
            step(bias, seen[2], errors.sum(0))
            step(table, seen[0], gradient, at)
        model = ToxicityModel(table @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
        logits = np.array([bags[k][2] @ model.weights[bags[k][1]] + model.bias for k in aside], np.float64)
        loss = np.logaddexp(0, np.where(every[aside] == 1, -logits, logits)).mean() if len(aside) else -np.inf
        waited = 0 if loss < best[0] or not len(aside) else waited + 1
        if not waited:
            best = (loss, model, logits)
        if waited == PATIENCE:
            break
    model, logits = best[1:]
    if len(aside):
        scale, shift = _calibrated(logits, every[aside])
        model = ToxicityModel(model.weights * np.float32(scale), model.bias * scale + shift)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on up to ``most`` documents of each label, the first by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are ignored.  Executors turn whole texts
    into n-gram bags of bounded size.  The driver fetches these part by part, each a random share of the documents, until it
    has all or ``TRAINING_ENTRIES`` table rows (8 bytes each), as very long texts have large bags.  Without labelled
    documents the model scores every text 0.5.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
    counts = dict(labels.groupBy("label").count().collect())
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("label") == label) \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.unionByName(some)
    bags = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text").mapInArrow(_bags, "doc_id long, label int, rows binary, shares binary"),
        "toxicity_bags")
    fetched, entries = [], 0
    for part in range(PARTS):
        if entries >= TRAINING_ENTRIES:
            break
        rows = bags.where(F.pmod(F.hash("doc_id"), F.lit(PARTS)) == part).toArrow()
        fetched.append(_Part(rows))
        entries += len(fetched[-1].rows)
    model = fit([bag for part in fetched for bag in part.bags()])
    if len(counts) == 2:
        # Training saw at most ``most`` of each label; the bias goes back to how common they are.
        model.bias += float(np.log(counts[1] / min(counts[1], most)) - np.log(counts[0] / min(counts[0], most)))
    return model


class _Part:
    """Bags of some documents, in arrays that hold them all."""

    def __init__(self, rows: pa.Table):
        order = sorted(range(len(rows)), key=lambda k: (rows["doc_id"][k].as_py(), rows["rows"][k].as_py()))
        rows = rows.take(order)
        self.labels = rows["label"].to_numpy()
        self.rows = np.frombuffer(b"".join(rows["rows"].to_pylist()), "<i4")
        self.shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), "<f4")
        self.ends = np.cumsum(pc.binary_length(rows["rows"]).to_numpy() // 4, dtype=np.int64)

    def bags(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for label, start, end in zip(self.labels, np.append(0, self.ends[:-1]), self.ends):
            yield int(label), self.rows[start:end], self.shares[start:end]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity between 0 and 1, from each whole text alone.

    Null and empty texts get the score of a text without n-grams.  Repeated rows score alike.  A column toxicity
    of the input is replaced.
    """
    # A megabyte, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(texts):
        model = ToxicityModel(*shared.value)
        return texts.map(lambda text: model.score(text or ""))

    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels training must not see: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out quarter's labels."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
