"""Exact duplicates, found through a cuckoo filter over the digests of live texts."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents, staged

SLOTS = 4
MAX_KICKS = 200
#: Digests that one index holds before the task starts another; about 300 bytes each.
INDEX_KEYS = 250_000

GROUPS = pa.schema([("digest", pa.binary()), ("doc_id", pa.int64()), ("copies", pa.int64()),
                    ("withdrawn", pa.bool_())])
GROUPS_DDL = "digest binary, doc_id long, copies long, withdrawn boolean"


class DigestIndex:
    """The live digests of one range: 16-bit fingerprints in a cuckoo filter, full digests in buckets.

    The filter answers most look-ups of new digests.  A hit is checked against the digests
    stored in the bucket, so a false positive costs a look but never merges two texts.
    """

    def __init__(self, buckets: int = 64):
        self.content: dict[int, list[list]] = {}
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    @staticmethod
    def _hash(digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[8:16], "little"), int.from_bytes(digest[16:18], "little") or 1

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _holds(self, bucket: int, mark: int) -> int:
        """The slot of a fingerprint in a bucket, or -1."""
        start = SLOTS * bucket
        for slot in range(start, start + SLOTS):
            if self.slots[slot] == mark:
                return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The entry [digest, doc_id, copies] of a live digest."""
        key, mark = self._hash(digest)
        first = key & self.mask
        if self._holds(first, mark) < 0 and self._holds(self._other(first, mark), mark) < 0:
            return None
        return next((entry for entry in self.content.get(key, ()) if entry[0] == digest), None)

    def insert(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        """Add a digest that is not live yet; a full filter is built anew at twice the size."""
        key, mark = self._hash(digest)
        self.content.setdefault(key, []).append([digest, doc_id, copies])
        self.size += 1
        if not self._place(key & self.mask, mark):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest and its fingerprint; False if it is not live."""
        entry = self.find(digest)
        if entry is None:
            return False
        key, mark = self._hash(digest)
        entries = self.content[key]
        entries.remove(entry)
        if not entries:
            del self.content[key]
        first = key & self.mask
        slot = self._holds(first, mark)
        self.slots[slot if slot >= 0 else self._holds(self._other(first, mark), mark)] = 0
        self.size -= 1
        return True

    def _place(self, bucket: int, mark: int) -> bool:
        for kick in range(MAX_KICKS):
            for at in (bucket, self._other(bucket, mark)):
                slot = self._holds(at, 0)
                if slot >= 0:
                    self.slots[slot] = mark
                    return True
            bucket = self._other(bucket, mark)
            slot = SLOTS * bucket + kick % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        buckets = self.mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._place(key & self.mask, self._hash(entry[0])[1])
                   for key, entries in self.content.items() for entry in entries):
                return

    def entries(self) -> Iterator[list]:
        for entries in self.content.values():
            yield from entries


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and batch, so that a text with very many copies shuffles few rows."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["digest", "withdrawn"]).aggregate(
            [("doc_id", "max"), ("copies", "sum")])
        yield from pa.table({"digest": rows["digest"], "doc_id": rows["doc_id_max"],
                             "copies": rows["copies_sum"], "withdrawn": rows["withdrawn"]},
                            schema=GROUPS).to_batches()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the rows of one digest range through an index; withdrawn digests come after the live ones."""

    def result(index: DigestIndex) -> pa.RecordBatch:
        found = list(index.entries())
        return pa.record_batch([pa.array([entry[0] for entry in found], pa.binary()),
                                pa.array([entry[1] for entry in found], pa.int64()),
                                pa.array([entry[2] for entry in found], pa.int64()),
                                pa.array([False] * len(found))], schema=GROUPS)

    index, prefix = DigestIndex(), None
    for batch in batches:
        for digest, doc_id, copies, withdrawn in zip(*(column.to_pylist() for column in batch.columns)):
            if digest[:2] != prefix:
                prefix = digest[:2]
                if index.size >= INDEX_KEYS:
                    yield result(index)
                    index = DigestIndex()
            if withdrawn:
                index.delete(digest)
                continue
            entry = index.find(digest)
            if entry is None:
                index.insert(digest, doc_id, copies)
            else:
                entry[2] += copies
                if doc_id is not None and (entry[1] is None or doc_id > entry[1]):
                    entry[1] = doc_id
    yield result(index)


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Group documents whose texts are identical; the row with the largest id stays.

    Returns a row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.  A null text
    counts as empty.  A null id is smaller than any other; a group of null ids alone keeps none of its rows.
    Rows repeated with one id all count, and are all kept if their id is.  Texts in ``withdrawn`` are deleted
    from the index: their documents get a null keep_id, group_size 0 and are not kept.  Other columns are
    ignored.

    Digests, not texts, are shuffled, combined per batch beforehand.  Tasks take ranges of digests, and one
    index holds a bounded number of them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digests = staged(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                 F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")
    rows = digests.select("digest", "doc_id", F.lit(1).cast("long").alias("copies"), F.lit(False).alias("withdrawn"))
    if withdrawn is not None:
        gone = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256))
        rows = rows.unionByName(withdrawn.select(
            gone.alias("digest"), F.lit(None).cast("long").alias("doc_id"),
            F.lit(0).cast("long").alias("copies"), F.lit(True).alias("withdrawn")))
    prefix = F.substring("digest", 1, 2)
    groups = staged(
        rows.mapInArrow(_combined, GROUPS_DDL)
        .repartition(prefix)
        .sortWithinPartitions(prefix, "withdrawn")
        .mapInArrow(_indexed, GROUPS_DDL)
        .select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")),
        "digest_groups")
    return digests.join(groups, "digest", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_documents(spark, tables_dir))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
