"""Orders stored as Avro files.

Spark's Avro source ships with Spark but is not always registered under the
short name ``avro``; the file format class works either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> None:
    """Write ``df`` as Avro files (replacing ``path``)."""
    df.write.format(AVRO_FORMAT).mode("overwrite").save(path)


def read_avro(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Avro files; with ``schema`` (DDL) the files are read with that schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
