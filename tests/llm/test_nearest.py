import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.llm import nearest


@pytest.fixture(scope="module")
def clustered(spark):
    """Vectors around sixty centres, so that the tree has many leaves."""
    random = np.random.default_rng(8)
    points = random.normal(size=(60, 16)).repeat(100, 0) * 4 + random.normal(size=(6000, 16))
    rows = [(k, point.tolist(), "x") for k, point in enumerate(points)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string").repartition(5)


def test_most_neighbours_are_found(clustered):
    points, embeddings = clustered
    found = nearest.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distances = np.sqrt(((points - points[query]) ** 2).sum(1))
        distances[query] = np.inf
        assert rows["rank"].tolist() == list(range(1, 11)) and rows["score"].is_monotonic_increasing
        assert rows["score"].tolist() == distances[rows["vec_id"]].tolist()
        hits += len(set(rows["vec_id"]) & set(np.argsort(distances)[:10]))
    assert len(found) == 1200 and hits >= 0.9 * 1200


def test_searches_leave_out_most_vectors(clustered):
    indexed, searches = nearest.index_and_searches(clustered[1], F.col("vec_id") % 50 == 0)
    sizes = indexed.groupBy("leaf").count()
    assert indexed.count() == 6000 and sizes.count() > 100
    compared = searches.select(F.explode("leaves").alias("leaf")).join(sizes, "leaf").agg(F.sum("count")).first()[0]
    assert compared < 0.1 * 6000 * 120


def test_copies_of_a_query_take_no_places(spark):
    rows = [(7, [1.0, 2.0])] * 50 + [(k, [float(k), 1.0]) for k in range(100, 160)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 7)
    assert [row["vec_id"] for row in found.orderBy("rank").collect()] == list(range(100, 110))


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(none, F.lit(True)).isEmpty()
