"""From raw documents to packed training sequences.

Toxic documents go, repeated passages go, one document of each group of near duplicates stays, sources are repeated to
their target weights, and what is left is packed into sequences.  Every stage takes all documents that the one before
kept and returns the same columns, but for the last, which returns the pieces of the packed sequences.

A document without text stays until the end, where it is one end token; null and empty texts are alike.  Rows that repeat
are documents of their own until the n-gram join, which keeps all rows of the id that stays.  Documents with a null doc_id
have no place in the join and go there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.line_dedup import remove_repeated_lines
from keyline.llm.mixing import mixed
from keyline.llm.ngram_join import near_duplicates
from keyline.llm.packing import pack_documents
from keyline.llm.staging import read_documents, staged
from keyline.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document of which nothing is left goes."""
    cleaned = remove_repeated_lines(docs)
    left = F.col("removed_lines") > 0
    return cleaned.where(~left | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.when(left, F.length("text")).otherwise(F.col("n_chars")).cast("long")) \
        .select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram join", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's result is written before the next reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
