"""Token-id tables: documents compressed one by one with a shared dictionary, readable alone.

A table is a folder of Parquet files in doc_id order.  A row is a shard of neighbouring documents::

    part, shard     order of the shards
    first_start     token ids of the part before this shard
    doc_ids         the documents, in order
    token_ends      ids up to the end of each document, from the shard's start
    byte_ends       the offset index: end of each document's frame in ``frames``
    frames          one zstandard frame after the other, each holding one document's ids
    dictionary_hash checksum of the dictionary that the frames need

The dictionary and the parts' lengths are beside it in ``dictionary`` and ``parts``.  Parquet's statistics lead to
the shard of a document, and the offset index to its frame.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.encoding import text_encoder, text_slices
from keyline.llm.staging import read_documents
from keyline.session import run_folder

END_OF_DOCUMENT = 0
#: Documents on whose ids the dictionary is trained, and its size in bytes.
DICTIONARY_DOCUMENTS = 500
DICTIONARY_BYTES = 64 << 10
#: A shard ends after this many compressed bytes or documents.
SHARD_BYTES = 4 << 20
SHARD_DOCUMENTS = 4096
LEVEL = 3

SHARDS = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("token_ends", pa.list_(pa.int64())), ("byte_ends", pa.list_(pa.int64())), ("frames", pa.binary()),
    ("dictionary_hash", pa.int64())])
SHARDS_DDL = ("part int, shard int, first_start long, doc_ids array<long>, token_ends array<long>, "
              "byte_ends array<long>, frames binary, dictionary_hash long")
IDS_DDL = "part int, part_start long, doc_id long, ids binary"


def _ids(texts: list[str | None], tokenizer: str) -> list[bytes]:
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    return [ids + end for ids in text_encoder(tokenizer).encode([text or "" for text in texts])]


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for short documents, from the ids of a few documents chosen by a hash of their ids.

    It only affects how small the frames are.  With too few documents to train on there is none, and frames stand
    alone.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)

    def serialized(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([ids[:DICTIONARY_BYTES // 4] for ids in _ids(
                batch["text"].to_pylist(), tokenizer)], pa.binary())], names=["ids"])

    samples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text") \
        .mapInArrow(serialized, "ids binary").toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text of ``docs`` with a vocabulary file and write the ids in doc_id order.

    Each document ends with id 0.  Null and empty texts are that id alone.  A null doc_id comes first, rows repeated
    with one doc_id are written each, in any order, and other columns are ignored.  Tasks take ranges of doc_id
    and hold one shard at a time.
    """
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    checksum = zlib.crc32(dictionary)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, tokens, ends, frames = [], [], [], bytearray()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "first_start": start, "doc_ids": doc_ids, "token_ends": tokens,
                "byte_ends": ends, "frames": bytes(frames), "dictionary_hash": checksum}], schema=SHARDS)

        for batch in batches:
            for some in text_slices(batch):
                for doc_id, ids in zip(some["doc_id"].to_pylist(), _ids(some["text"].to_pylist(), tokenizer)):
                    frames += compressor.compress(ids)
                    doc_ids.append(doc_id)
                    tokens.append((tokens[-1] if tokens else 0) + len(ids) // 4)
                    ends.append(len(frames))
                    if len(frames) >= SHARD_BYTES or len(doc_ids) >= SHARD_DOCUMENTS:
                        yield row()
                        shard, start = shard + 1, start + tokens[-1]
                        doc_ids, tokens, ends, frames = [], [], [], bytearray()
        if doc_ids:
            yield row()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()) \
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first()) \
        .mapInArrow(shards, SHARDS_DDL) \
        .write.option("compression", "none").parquet(f"{path}/shards")
    # The parts' lengths, one row for each writing task, give every part its place.
    lengths = spark.read.schema(SHARDS_DDL).parquet(f"{path}/shards").groupBy("part").agg(
        F.max(F.col("first_start") + F.element_at("token_ends", -1)).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths.withColumn("part_start", F.coalesce(F.sum("tokens").over(before), F.lit(0))) \
        .write.parquet(f"{path}/parts")
    spark.createDataFrame([(checksum, bytearray(dictionary))], "dictionary_hash long, dictionary binary") \
        .write.parquet(f"{path}/dictionary")


def _shards_and_dictionary(spark: SparkSession, path: str) -> tuple[DataFrame, dict[int, bytes]]:
    stored = spark.read.parquet(f"{path}/dictionary").collect()  # one row of bounded size
    return (spark.read.schema(SHARDS_DDL).parquet(f"{path}/shards"),
            {row["dictionary_hash"]: bytes(row["dictionary"]) for row in stored})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), and ids (little-endian unsigned 32-bit) of every document."""
    shards, dictionaries = _shards_and_dictionary(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {key: zstandard.ZstdDecompressor(dict_data=_dictionary(data)) for key, data in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                reader, frames = readers[row["dictionary_hash"]], memoryview(row["frames"])
                for at in range(0, len(row["doc_ids"]), 256):
                    ids = [reader.decompress(frames[start:end]) for start, end in zip(
                        [0, *row["byte_ends"]][at:at + 256], row["byte_ends"][at:at + 256])]
                    starts = [row["first_start"] + before for before in [0, *row["token_ends"]][at:at + len(ids)]]
                    yield pa.record_batch([
                        pa.array([row["part"]] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                        pa.array(row["doc_ids"][at:at + 256], pa.int64()), pa.array(ids, pa.binary())],
                        names=["part", "part_start", "doc_id", "ids"])

    parts = spark.read.parquet(f"{path}/parts").select("part", F.col("part_start").alias("before"))
    return shards.mapInArrow(documents, IDS_DDL).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """One document's ids: reads the shard that holds it and decompresses one frame."""
    shards, dictionaries = _shards_and_dictionary(spark, path)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    start = F.coalesce(F.get("byte_ends", at - 2), F.lit(0))
    row = shards.where(at > 0).select("dictionary_hash", F.substring(
        F.col("frames"), (start + 1).cast("int"), (F.get("byte_ends", at - 1) - start).cast("int")).alias("frame")).first()
    if row is None:
        return None
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionaries[row["dictionary_hash"]]))
    return np.frombuffer(reader.decompress(bytes(row["frame"])), "<u4")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents, and read back each one's place, length and checksum."""
    path = run_folder(spark, "token_files")
    write_token_files(read_documents(spark, tables_dir), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
