"""Finds stretches of words that repeat with a period, such as looping generated text.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that is at least two periods
long and that no neighbouring word extends.  Every word of a run therefore occurs in it at least twice.  So a word that
occurs once in a segment belongs to no run of that segment and splits it; the parts are split again by their own words,
until none splits further.  Ordinary prose falls apart at once.

What is left is compared with itself at every lag.  A run of period q repeats at least q words at lag q, so it is
enough to compare groups of at most half as many words, at every place that is a multiple of the group's size.  Each
match is then extended as far as words agree.  A segment of n words costs about n log n comparisons.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
#: Comparisons made at once.
STEP = 1 << 22


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def frequent_segments(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Segments (start, end) of at least ``shortest`` words in which every word occurs twice or more."""
    places, segments = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(places):
        pairs = segments * (int(words.max()) + 1) + words[places]
        _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = counts[which] > 1
        whole = kept.all()
        places, segments = places[kept], segments[kept]
        # A new segment begins where a word is missing in between, or where another segment began.
        cuts = np.flatnonzero((np.diff(places) > 1) | (np.diff(segments) != 0)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(places))
        long = ends - starts >= shortest
        if whole and long.all():
            return list(zip(places[starts].tolist(), (places[ends - 1] + 1).tolist()))
        inside = np.repeat(long, ends - starts)
        segments = np.repeat(np.arange(len(starts)), ends - starts)[inside]
        places = places[inside]
    return []


def _groups(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two up to half the words, a number for the group of so many words at each place."""
    levels = [words]
    while 2 << len(levels) <= len(words):
        half, size = levels[-1], 1 << (len(levels) - 1)
        pairs = half[:-size] * (int(half.max()) + 1) + half[size:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return levels


def _agreeing(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two places on, forwards (``step`` 1) or backwards (-1), ``left`` being the lower."""
    total = np.zeros(len(left), np.int64)
    n = len(levels[0])
    for level in [*range(len(levels) - 1, -1, -1)]:
        size = 1 << level
        while True:  # the largest size may fit several times, any other once
            a = left + total if step > 0 else left - total - size + 1
            b = right + total if step > 0 else right - total - size + 1
            possible = (a >= 0) & (b + size <= n)
            same = np.zeros(len(left), bool)
            same[possible] = levels[level][a[possible]] == levels[level][b[possible]]
            total[same] += size
            if size * 2 <= n and level < len(levels) - 1 or not same.any():
                break
    return total


def runs_of_segment(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment, in order."""
    n, levels = len(words), _groups(words)
    found: dict[tuple[int, int], int] = {}
    for level, groups in enumerate(levels):
        size = 1 << level
        lags = np.arange(1 if size == 1 else 2 * size, min(4 * size, n // 2 + 1))
        places = np.arange(0, len(groups), size)
        if not len(lags):
            break
        each = max(1, STEP // len(lags))
        for begin in range(0, len(places), each):
            left = places[begin:begin + each, None]
            right = left + lags
            possible = right < len(groups)
            same = possible & (groups[left] == groups[np.where(possible, right, 0)])
            row, column = np.nonzero(same)
            at, lag = left[row, 0], lags[column]
            new = np.ones(len(at), bool)
            for (start, end), period in found.items():
                if end - start >= 2 * lags[0]:  # longer lags that match within a run are multiples of its period
                    inside = slice(*np.searchsorted(at, (start, end)))
                    new[inside] &= (lag[inside] % period != 0) | (at[inside] + lag[inside] + size > end)
            at, lag = at[new], lag[new]
            if not len(at):
                continue
            start = at - _agreeing(levels, at - 1, at + lag - 1, -1)
            end = at + lag + _agreeing(levels, at, at + lag, 1)
            good = end - start >= np.maximum(shortest, 2 * lag)
            for bounds in np.unique(np.stack([start[good], end[good], lag[good]], 1), axis=0).tolist():
                # A multiple of a run's period has the same bounds, and comes later.
                found.setdefault((bounds[0], bounds[1]), bounds[2])
    return sorted((start, end - start, period) for (start, end), period in found.items())


def word_runs(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """All runs among a text's words, as rows (start, length, period) by start, then period."""
    runs = []
    if len(words) >= shortest:
        numbers = word_numbers(words)
        for start, end in frequent_segments(numbers, shortest):
            runs += [(start + at, length, period) for at, length, period in runs_of_segment(numbers[start:end], shortest)]
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: those outside all runs and in the first period of each run that holds them."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with its runs of at least ``shortest`` words, and its text without their repetitions.

    Words are what white space (space, tab to carriage return) separates.  ``runs`` has the start (a word's number
    from 0), length and period of each run, by start, then period.  ``collapsed`` has the words that stay, joined by one
    space.  Null and empty texts have no runs and an empty ``collapsed``.  Each row stands for itself, so repeated rows
    are fine; columns of these two names in the input are replaced.
    """
    if shortest < 2:
        raise ValueError("a run has at least two words")
    rest = docs.drop("runs", "collapsed")
    schema = rest.schema.simpleString()[len("struct<"):-1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().split()
                found = word_runs(words, shortest)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                collapsed.append(b" ".join(without_repeats(words, found)).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                             [*batch.schema.names, "runs", "collapsed"])

    return rest.mapInArrow(find, f"{schema}, runs {RUNS}, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the text that stays.

    Of equally long runs the first counts, then the one with the smaller period; without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    period = -F.col("best.shorter")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"), period.alias("period"),
        F.expr("best.length * 1000 div -best.shorter").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
