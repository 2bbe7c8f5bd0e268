"""Approximate nearest neighbours by a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.staging import staged

NEIGHBOURS = 10
#: Vectors the tree is fitted on, and a quarter of them that it doesn't see, to calibrate searches; every vector is indexed.
SAMPLE = 20_000
HELD_OUT = 1 / 4
BRANCHES = 8
#: Sampled vectors in a leaf, at most.  Small leaves let a search leave out more vectors.
LEAF_SAMPLE = 30
#: Leaves are shuffled by region, a subtree with at most this share of the sample, so a query is sent once per region.
REGION_SHARE = 1 / 16
#: Share of the true neighbours that searches of the sample must find.
RECALL = 0.97
#: Most vectors, and most queries, that one task compares at once.
BLOCK = 4096

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes in rows: centre, children and region; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    regions: list[int] = field(default_factory=list)

    def add(self, points: np.ndarray, random: np.random.Generator, most: int, region_most: float,
            region: int | None = None) -> int:
        """Add a subtree with at most ``most`` of the points in a leaf, and ``region_most`` in a region unless a leaf has more."""
        node = len(self.centres)
        self.centres.append(points.mean(0) if len(points) else np.zeros(points.shape[1]))
        self.children.append([])
        self.regions.append(node if region is None else region)
        if region is None and len(points) <= region_most:
            region = node
        if len(points) > most:
            nearest = _k_means(points, random)
            parts = [points[nearest == k] for k in range(nearest.max() + 1)]
            if len(parts) > 1:
                self.children[node] = [self.add(part, random, most, region_most, region) for part in parts]
        return node

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root to the nearest child, again and again."""
        leaves = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            children = self.children[node]
            if not children:
                leaves[rows] = node
            elif len(rows):
                nearest = _distances(vectors[rows], np.stack([self.centres[c] for c in children])).argmin(1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(children)]
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search."""
        away = ((np.asarray(self.centres) - query) ** 2).sum(1).tolist()
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            children = self.children[node]
            if not children:
                yield node
            for child in children:
                heapq.heappush(queue, (away[child], child))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * points @ centres.T


def _k_means(points: np.ndarray, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Cluster numbers without gaps; points that are all equal are one cluster."""
    different = np.unique(points, axis=0)
    centres = random.permutation(different)[:BRANCHES]
    for _ in range(rounds):
        nearest = np.unique(_distances(points, centres).argmin(1), return_inverse=True)[1]
        centres = np.stack([points[nearest == k].mean(0) for k in range(nearest.max() + 1)])
    return nearest


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _calibrated_visits(tree: Tree, sample: np.ndarray, held_out: int) -> int:
    """Fewest leaves to visit so that sampled queries find the wanted share of their nearest neighbours.

    The queries are among the first ``held_out`` vectors, which the tree wasn't fitted on: those it was fitted on lie
    nearer to the centres than others do.
    """
    leaves = tree.assign(sample)
    ranks = []
    for query in range(min(held_out, 500)):
        distances = ((sample - sample[query]) ** 2).sum(1)
        distances[query] = np.inf
        nearest = np.argsort(distances, kind="stable")[:NEIGHBOURS]
        order = {leaf: rank for rank, leaf in enumerate(tree.visits(sample[query]), 1)}
        ranks += [order[leaf] for leaf in leaves[nearest]]
    return int(np.quantile(ranks, RECALL, method="higher")) if ranks else 1


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """The nearest vectors of one block, in the leaves that it visits, for each query of another, by exact distances."""
    vectors = vectors.sort_by("leaf")
    ids, points = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
    leaves, first = np.unique(vectors["leaf"].to_numpy(), return_index=True)
    rows = dict(zip(leaves.tolist(), np.split(np.arange(len(ids)), first[1:])))
    found = []
    for query, point, visited in zip(queries["query_id"].to_pylist(), _matrix(queries["vector"]), queries["leaves"].to_pylist()):
        near = [rows[leaf] for leaf in visited if leaf in rows]
        if not near:
            continue
        others = np.concatenate(near)
        others = others[ids[others] != query]
        distances = np.sqrt(((points[others] - point) ** 2).sum(1))
        nearest = np.lexsort((ids[others], distances))[:NEIGHBOURS]
        found.append((np.full(len(nearest), query), ids[others[nearest]], distances[nearest]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """The nearest other vectors of each query: query_id, rank, vec_id, score (Euclidean distance).

    ``embeddings`` has vec_id and embedding; ``is_query`` picks the queries among its rows.  Vectors that are null,
    zero, not finite or not of the usual length take no part, nor do rows with a null vec_id.  Ties go to the
    smaller vec_id.  Rows repeated with one vec_id each count as candidates, and as one query.  Other columns are
    ignored.

    The tree and the number of leaves to visit come from ``SAMPLE`` vectors, the first by a hash of the id.
    All vectors are then indexed by leaf.  Regions of leaves are cut into blocks of vectors and blocks of
    queries, so a vector that very many rows share is compared by many tasks.  How many vectors a search can leave out
    depends on them: few where they lie evenly in all directions, nearly all where they form clusters.
    """
    indexed, searches = index_and_searches(embeddings, is_query)
    if indexed is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # One row per region, however many vectors there are.
    blocks = indexed.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("vector_blocks")).join(
        searches.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks")), "region")
    blocks = staged(blocks, "region_blocks")

    def numbered(rows: DataFrame, own: str, other: str, row_id: str) -> DataFrame:
        """Each row in one block of its kind, beside every block of the other kind in its region."""
        return rows.join(F.broadcast(blocks), "region") \
            .withColumn(own, F.pmod(F.xxhash64(row_id), F.col(own + "s")).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))

    key = ["region", "vector_block", "query_block"]
    points = numbered(indexed, "vector_block", "query_block", "vec_id").select(*key, "leaf", "vec_id", "vector")
    asks = numbered(searches, "query_block", "vector_block", "query_id").select(*key, "query_id", "vector", "leaves")
    found = points.groupBy(*key).cogroup(asks.groupBy(*key)).applyInArrow(_compare, FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS) \
        .select("query_id", "rank", "vec_id", "score")


def index_and_searches(embeddings: DataFrame, is_query: Column) -> tuple[DataFrame | None, DataFrame | None]:
    """All usable vectors with their leaf and region, and for each query and region the leaves that it visits there.

    None without usable vectors.
    """
    vectors = embeddings.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("is_query"))
    usual = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return None, None
    vectors = vectors.where(F.size("vector") == usual["length"])

    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"])
    random = np.random.default_rng(3)
    tree = Tree()
    held_out = int(HELD_OUT * len(sample))
    tree.add(sample[held_out:], random, LEAF_SAMPLE, REGION_SHARE * len(sample))
    visits = _calibrated_visits(tree, sample, held_out)
    model = embeddings.sparkSession.sparkContext.broadcast((tree.centres, tree.children, tree.regions))  # bounded by the sample

    def assign(batches):
        tree = Tree(*model.value)
        for batch in batches:
            leaves = tree.assign(_matrix(batch["vector"]))
            regions = np.asarray(tree.regions)[leaves]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves), pa.array(regions)],
                                             [*batch.schema.names, "leaf", "region"])

    indexed = staged(vectors.mapInArrow(
        assign, "vec_id long, vector array<double>, is_query boolean, leaf long, region long"), "vector_leaves")
    # One row per leaf, however many vectors there are.
    sizes = dict(indexed.groupBy("leaf").count().collect())
    # Copies of a query's own row can't be found, so the search must see as many more vectors.
    queries = indexed.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))

    def visited(batches):
        tree = Tree(*model.value)
        for batch in batches:
            visited_leaves = []
            for query, copies in zip(_matrix(batch["vector"]), batch["copies"].to_pylist()):
                seen, mine = 0, {}
                for rank, leaf in enumerate(tree.visits(query)):
                    if rank >= visits and seen >= NEIGHBOURS + copies:
                        break
                    if leaf in sizes:
                        seen += sizes[leaf]
                        mine.setdefault(tree.regions[leaf], []).append(leaf)
                visited_leaves.append(list(mine.items()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(visited_leaves, pa.map_(pa.int64(), pa.list_(pa.int64())))],
                [*batch.schema.names, "visited"])

    searches = queries.mapInArrow(visited, "query_id long, vector array<double>, copies long, visited map<long, array<long>>")
    return indexed, staged(searches.select("query_id", "vector", F.explode("visited").alias("region", "leaves")), "leaf_visits")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
