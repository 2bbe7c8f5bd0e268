"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by partition and pigeonhole.

Sets of similar sizes share a band.  Their shingles are dealt to the band's segments by hash.  Two similar sets differ
in at most H shingles, so with more than H segments they agree in one (level 1), and with more than H / 2 there is one
where they differ in one shingle at most (level 2).  A level-1 set is indexed by its segments, a level-2 set also by each
segment less one shingle.  The cheaper level is chosen for each band: level 1 writes fewer keys, level 2 brings fewer
sets together by accident.  Sets that share a key are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.components import connected_components
from keyline.llm.shingles import mix, shingle_sets
from keyline.llm.staging import read_documents, staged, staged_briefly

BAND_RATIO = 1.5
#: Keys are shuffled in so many parts, one after the other, as all of them take more room than the texts.
KEY_PARTS = 4
#: Share of shingles that two unrelated documents are taken to have in common, when levels are chosen.
COMMON_SHARE = 0.02
#: Keys of at most this many nodes are compared pair by pair, each pair once for all its keys.
FEW_NODES = 48
#: Most nodes, and about the most shingles, of one key that a task compares with each other at once.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Sets link when ``den`` times their intersection is at least ``num`` times their union."""

    num: int
    den: int

    def links(self, both: int, either: int) -> bool:
        return either > 0 and self.den * both >= self.num * either


@dataclass(frozen=True)
class Band:
    """Sizes up to ``last``, cut into segments; ``spare`` segments make up for empty ones."""

    number: int
    last: int
    segments: int
    spare: int
    level: int


def make_bands(similarity: Similarity, documents: int, largest: int) -> list[Band]:
    """Bands for sets of up to ``largest`` shingles in a corpus of ``documents``."""
    bands, last = [], 1
    while not bands or bands[-1].last < largest:
        before = last if bands else 0
        last = max(last + 1, int(last * max(BAND_RATIO, similarity.den / similarity.num + 0.01))) if bands else 1
        differences = last * (similarity.den - similarity.num) // similarity.num
        options = []
        for level in (1, 2):
            least = differences // level + 1
            spare = 0
            for _ in range(8):  # more segments make more of them empty
                empty = (least + spare) * exp(-(before + 1) / (least + spare))
                spare = 0 if least == 1 else ceil(level * (empty + 2 * sqrt(empty)))
            segments = least + spare
            mean = last / segments
            keys = segments + (last if level == 2 else 0)
            chance = exp(-mean) * (exp(mean * COMMON_SHARE) - 1) * (1 if level == 1 else (1 + mean) * COMMON_SHARE)
            options.append((keys + documents * segments * chance / 1000, Band(len(bands), last, segments, spare, level)))
        bands.append(min(options, key=lambda option: option[0])[1])
    return bands


def band_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """Index keys of a set in one band."""
    # Segments are ranges of the sorted hashes.
    segment = ((shingles >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(band.segments)))
    mixed = mix(shingles + np.uint64(band.number))
    used, sums = segment[starts], np.add.reduceat(mixed, starts)
    salt = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(band.number << 40))
    keys = [mix(sums + salt[used])]
    if band.level == 2:
        sizes = np.diff(np.append(starts, len(segment)))
        kept = np.repeat(sizes, sizes) > 1
        less = np.repeat(sums + salt[used], sizes) - mixed
        keys.append(mix(less[kept]))
        weak = int((sizes == 1).sum()) + band.segments - len(used)
    else:
        weak = band.segments - len(used)
    # Few empty segments can be left out, as similar sets then agree in another one.
    if weak * band.level > band.spare:
        empty = np.setdiff1d(np.arange(band.segments), used if band.level == 1 else used[sizes > 1])
        keys.append(mix(salt[empty]))
    return np.concatenate(keys)


def set_keys(shingles: np.ndarray, bands: list[Band], similarity: Similarity) -> np.ndarray:
    """Keys in the set's own band, and in the one below if sets there are large enough to be similar."""
    size = len(shingles)
    at = next(k for k, band in enumerate(bands) if size <= band.last)
    keys = [band_keys(shingles, bands[at])]
    if at and similarity.num * size <= similarity.den * bands[at - 1].last:
        keys.append(band_keys(shingles, bands[at - 1]))
    return np.concatenate(keys)


def _sets(docs: DataFrame, size: int, similarity: Similarity, documents: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the whole set) and the set's keys, once for each set in a task."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = make_bands(similarity, documents, 1 << 16), set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                sizes, nodes, keys = [], [], []
                for shingles in shingle_sets(some["text"].to_pylist(), size):
                    if len(shingles) > bands[-1].last:
                        bands = make_bands(similarity, documents, 2 * len(shingles))
                    node = int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)
                    sizes.append(len(shingles))
                    nodes.append(node)
                    keys.append(None if node in seen or not len(shingles)
                                else set_keys(shingles, bands, similarity).view(np.int64))
                    seen.add(node)
                if len(seen) > 500_000:
                    seen.clear()
                yield pa.record_batch([some["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                       pa.array(keys, pa.list_(pa.int64()))],
                                      names=["doc_id", "n_shingles", "node", "keys"])

    return docs.mapInArrow(index, "doc_id long, n_shingles long, node long, keys array<long>")


def _combined(part: int):
    """Keys of one part and nodes of a batch.  Of the nodes that share a key here, one goes on and is the others' pivot."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["keys"]
            keys = lists.flatten().to_numpy()
            own = keys % KEY_PARTS == part
            nodes = np.repeat(batch["node"].to_numpy(), lists.value_lengths().fill_null(0).to_numpy())[own]
            keys = keys[own]
            order = np.argsort(keys, kind="stable")
            yield _with_pivots(keys[order], nodes[order], None)[0]

    return combine


def _with_pivots(keys: np.ndarray, nodes: np.ndarray, carried: tuple[int, int] | None):
    """Rows (key, node, pivot) of sorted keys: the first node of a key has no pivot and is the others'."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
    pivots = np.repeat(nodes[first], np.diff(np.append(first, len(keys))))
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    if carried and len(keys) and keys[0] == carried[0]:
        end = first[1] if len(first) > 1 else len(keys)
        pivots[:end], leads[0] = carried[1], False
    keep = leads | (nodes != pivots)
    rows = pa.record_batch([pa.array(keys[keep]), pa.array(nodes[keep]), pa.array(pivots[keep], mask=leads[keep])],
                           names=["key", "node", "pivot"])
    return rows, ((int(keys[-1]), int(pivots[-1])) if len(keys) else carried)


def _starred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes of each key to its first one; rows come sorted by key, those with a pivot first."""
    carried = None
    for batch in batches:
        done = batch.filter(batch["pivot"].is_valid())
        yield done
        rest = batch.filter(batch["pivot"].is_null())
        rows, carried = _with_pivots(rest["key"].to_numpy(), rest["node"].to_numpy(), carried)
        yield rows.filter(rows["pivot"].is_valid())


KEYED = "key long, node long, pivot long"


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each remainder of the hashes: whether an odd number of them has it.

    Sketches of two sets differ in at most as many bits as the sets differ in shingles.
    """
    bits = max(8, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _least_difference(one: bytes, other: bytes) -> int:
    one, other = (np.frombuffer(sketch, np.uint8) for sketch in sorted((one, other), key=len))
    while len(other) > len(one):
        other = other[:len(other) // 2] ^ other[len(other) // 2:]
    return int(np.bitwise_count(one ^ other).sum())


def _possible(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) that sizes and parity sketches don't rule out; sketches are a small part of their sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("size_a", "size_b", "sketch_a", "sketch_b"))
            possible = []
            for size, other, one_sketch, other_sketch in zip(*columns):
                # Similar sets have den * both >= num * either, where both + either is the sum of their sizes.
                most = (similarity.den - similarity.num) * (size + other) // (similarity.den + similarity.num)
                possible.append(abs(size - other) <= most and _least_difference(one_sketch, other_sketch) <= most)
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(possible, pa.bool_()))

    for node in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(node), F.col("size").alias(f"size_{node}"),
                                       F.col("sketch").alias(f"sketch_{node}")), node)
    return pairs.mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by an exact count of common shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch["one"], batch["other"]):
                one, other = (np.frombuffer(value.as_buffer(), np.uint64) for value in (one, other))
                if len(one) > len(other):
                    one, other = other, one
                both = 0
                if similarity.den * len(one) >= similarity.num * len(other) > 0:
                    found = np.searchsorted(other, one)
                    both = int((other[np.minimum(found, len(other) - 1)] == one).sum())
                similar.append(similarity.links(both, len(one) + len(other) - both))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one, other = (sets.select(F.col("node").alias(node), F.col("shingles").alias(name))
                  for node, name in (("a", "one"), ("b", "other")))
    pairs = staged(_possible(pairs, sets, similarity), "possible_pairs")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def _crowd_links(similarity: Similarity):
    """Links that join the components of one key's nodes, from the counts of all their common shingles."""

    def compare(rows: pa.Table) -> pa.Table:
        nodes, components = rows["node"].to_numpy(), rows["component"].to_numpy()
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows["shingles"]]
        sizes = np.array([len(one) for one in sets])
        shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.bincount(column)[column] > 1
        row, column = row[common], np.unique(column[common], return_inverse=True)[1]
        both = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            first, last = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[first:last], column[first:last] - start] = 1
            both += part @ part.T
        both = both.astype(np.int64)
        similar = similarity.den * both >= similarity.num * (sizes[:, None] + sizes - both)
        # A link is needed only where it joins two components.
        label, found = components.copy(), []
        for one, other in np.argwhere(np.triu(similar & (components[:, None] != components), 1)):
            if label[one] != label[other]:
                label[label == label[other]] = label[one]
                found.append((nodes[one], nodes[other]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: Similarity = Similarity(80, 100)) -> DataFrame:
    """Groups of documents linked by similar word n-grams: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach.  Only A to Z change to lower case, words end at ASCII
    white space, and a text of fewer words is one shingle.  Texts without words, null ones included, link with
    nothing.  Rows with a null doc_id are left out, rows repeated with one id give a row each, and other columns are
    ignored.  Sets are told apart by 64-bit hashes.

    Equal sets are one node.  Each task passes on one node of a key and its ties to the others, so that a key that very
    many documents share shuffles few rows.  A key's nodes are compared with one pivot first, which settles a group of
    copies with one comparison for each.  Where several components are left, the rest is compared with each other: few
    nodes in pairs, many in blocks, which give only the links that join components.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    toward = F.when(F.col("pivot").isNull(), F.col("key")).otherwise(F.col("node"))
    with staged_briefly(_sets(docs, shingle_words, similarity, docs.count()), "shingle_keys") as indexed:
        words = staged(indexed.select("doc_id", "n_shingles", "node"), "shingle_counts")
        starred = reduce(DataFrame.unionByName, [staged(
            indexed.where("keys IS NOT NULL").select("node", "keys").mapInArrow(_combined(part), KEYED)
            .repartition(toward).sortWithinPartitions("key", "node").mapInArrow(_starred, KEYED), "shared_keys")
            for part in range(KEY_PARTS)])

    nodes = staged(words.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    members = starred.select("key", F.explode(F.array("node", "pivot")).alias("node")).distinct()
    # A text that others were copied from shares more keys than its copies do, so it comes first as a pivot.
    shared = members.groupBy("node").agg(F.count("*").alias("shared"))
    members = staged(members.join(shared, "node"), "key_members")
    wanted = members.select("node").distinct().join(nodes, "node")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                found = list(shingle_sets(some["text"].to_pylist(), shingle_words))
                yield pa.record_batch(
                    [some["node"], pa.array([len(one) for one in found], pa.int64()),
                     pa.array([parity_sketch(one) for one in found], pa.binary()),
                     pa.array([one.tobytes() for one in found], pa.binary())],
                    names=["node", "size", "sketch", "shingles"])

    sets = staged(docs.join(wanted, "doc_id").dropDuplicates(["node"]).select("node", "text")
                  .mapInArrow(shingles, "node long, size long, sketch binary, shingles binary"), "compared_sets")

    # One pivot for each key is compared with the key's other nodes.
    pivots = members.groupBy("key").agg(F.max(F.struct("shared", F.negative("node").alias("order"), "node")).alias("top"))
    facing = staged(members.join(pivots, "key").select("key", "node", F.col("top.node").alias("pivot"))
                    .where("node != pivot"), "facing_pivots")
    pairs = facing.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = staged(_verified(pairs, sets, similarity), "similar_pairs")
    groups = connected_components(links)

    # Where the rest of a key's nodes are still in several components, they are compared with each other.
    rest = facing.select("key", "node").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node")).join(sets.select("node", "size"), "node")
    mixed = rest.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes"),
        F.sum("size").alias("shingles")).where("low != high")
    rest = staged(rest.join(mixed, "key"), "mixed_keys")
    few, many = rest.where(F.col("nodes") <= FEW_NODES), rest.where(F.col("nodes") > FEW_NODES)
    left, right = few.alias("l"), few.alias("r")
    more = staged(_verified(
        left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node"))
                  & (F.col("l.component") != F.col("r.component")))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), sets, similarity), "similar_pairs")
    blocks = F.ceil(F.greatest(F.col("nodes") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    crowds = many.withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "component").join(sets.select("node", "shingles"), "node")
    more = staged(more.unionByName(crowds.groupBy("key", "low", "high").applyInArrow(
        _crowd_links(similarity), "a long, b long")), "similar_pairs")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = staged(grouped.join(smallest, "component").select("node", "component_id"), "classes")
    return words.where("n_shingles > 0").join(classes, "node").select("doc_id", "n_shingles", "component_id") \
        .unionByName(words.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), 3, Similarity(90, 100))
