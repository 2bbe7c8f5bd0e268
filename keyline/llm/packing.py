"""Packing documents into as few fixed-length training sequences as possible.

Pieces of one length are alike, so the packing is planned on counts of lengths, of which there are at most as many as
a sequence has tokens.  Pieces longer than a third of a sequence are paired first: the longest takes the longest
partner that fits, at most two to a sequence.  Shorter pieces then go, longest first, to the smallest gaps that hold
them.  Every piece finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.encoding import text_encoder, text_slices
from keyline.llm.staging import read_documents, staged

CAPACITY = 2048
END_OF_DOCUMENT = 0

PIECES_DDL = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, number long"


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first number, last number, first sequence, pieces each, offset) that place all pieces.

    ``counts`` has the number of pieces of each length.  Alike sequences are handled together, so the work and the
    number of runs depend on the lengths, not on how many pieces there are.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    runs, sequences = [], 0
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), by gap

    def place(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, used[length], used[length] + pieces - 1, sequence, each, offset))
        used[length] += pieces
        left[length] -= pieces

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            many, gap = left[longest], capacity - longest
        elif partner == longest:
            many, gap = left[longest] // 2, capacity - 2 * longest
            if not many:  # a single one is left of this length
                partner = large[at - 1] if at > 0 else None
                many, gap = 1, capacity - longest - (partner or 0)
        else:
            many, gap = min(left[longest], left[partner]), capacity - longest - partner
        if partner == longest:
            place(longest, 2 * many, sequences, 2, 0)
        else:
            place(longest, many, sequences, 1, 0)
            if partner is not None:
                place(partner, many, sequences, 1, longest)
        if gap:
            insort(gaps, (gap, sequences, many))
        sequences += many
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                fits = capacity // length
                insort(gaps, (capacity, sequences, -(-left[length] // fits)))
                sequences += -(-left[length] // fits)
                continue
            gap, first, many = gaps.pop(at)
            each = gap // length
            full = min(many, left[length] // each)
            if full:
                place(length, full * each, first, each, capacity - gap)
                if gap - each * length:
                    insort(gaps, (gap - each * length, first, full))
            if full < many:
                rest = left[length]
                if rest:
                    place(length, rest, first + full, rest, capacity - gap)
                    insort(gaps, (gap - rest * length, first + full, 1))
                    full += 1
                if full < many:
                    insort(gaps, (gap, first + full, many - full))
    return runs


def _pieces(tokenizer: str, capacity: int):
    """Pieces of each text, numbered within the task and length."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        numbers = [0] * (capacity + 1)
        for batch in batches:
            for some in text_slices(batch):
                rows = []
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    ids = memoryview(ids + end)
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, numbers[length]))
                        numbers[length] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      names=[name.split()[0] for name in PIECES_DDL.split(", ")])

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """A row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is the ids of its whole text and id 0; a null or empty text is that id alone.  Only documents longer
    than ``capacity`` are cut, into pieces of that length and a rest.  Pieces fill a sequence without gaps from
    offset 0.  Repeated rows are packed each, and other columns are ignored.

    The driver holds counts by length and the plan, both bounded by the capacity.  No piece is moved to find its
    place: numbers run within the task that cut it, and each task's share of a length is added up.
    """
    spark = docs.sparkSession
    pieces = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(_pieces(tokenizer, capacity), PIECES_DDL), "pieces")
    shares = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = staged(shares.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece_counts")
    counts = dict(shares.groupBy("length").agg(F.sum("pieces")).collect())
    runs = sorted(plan_packing(counts, capacity))
    shared = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 6))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = plan[:, 0] * (1 << 48) + plan[:, 1]
        for batch in batches:
            length, number = (batch[name].to_numpy().astype(np.int64) for name in ("length", "number"))
            run = plan[np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1]
            place = number - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["piece"], batch["start"], pa.array(length), batch["ids_crc32"],
                 pa.array(run[:, 3] + place // run[:, 4]), pa.array(run[:, 5] + place % run[:, 4] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = pieces.join(shares.select("length", "task", "before"), ["length", "task"]) \
        .withColumn("number", F.col("number") + F.col("before")).drop("task", "before")
    return numbered.mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return pack_documents(read_documents(spark, tables_dir),
                          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
