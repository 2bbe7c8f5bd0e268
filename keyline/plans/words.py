"""Word counts over a log of free-text lines.

Tokens follow :func:`keyline.functions.text.tokens`: lower-cased text cut at
runs of characters other than ASCII letters, digits and underscore, with a
leading empty token kept and trailing ones dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import tokens
from keyline.sources.logs import read_log


def line_tokens(lines: DataFrame) -> DataFrame:
    """``log_offset`` and the token array of each line (null for a null line)."""
    return lines.select("log_offset", tokens(F.col("line")).alias("tokens"))


def words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence, with the line's record time."""
    return lines.where(F.col("line").isNotNull()).select(
        "record_ts", F.explode(tokens(F.col("line"))).alias("word")
    )


def counts(lines: DataFrame) -> DataFrame:
    """Occurrences per word (a long), reduced map-side before the shuffle."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def published_counts(lines: DataFrame) -> DataFrame:
    """Word counts as text, the form the counts are published in."""
    return counts(lines).select("word", F.col("occurrences").cast("string").alias("count"))


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per word in tumbling UTC hours of record time; nothing is dropped."""
    agg = words(lines).groupBy(F.window("record_ts", "1 hour").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "occurrences"
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    The counts are exact (a distributed aggregate that spills, so memory per
    task stays bounded); only the final ``k`` rows meet on one task, through
    Spark's take-ordered operator.
    """
    return (
        counts(lines)
        .orderBy(F.col("occurrences").desc(), F.col("word"))
        .limit(k)
        .select("word", F.col("occurrences").cast("double").alias("estimated_count"))
    )


# Jobs over a folder of log tables.


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's number of occurrences over all lines, as text."""
    return published_counts(read_log(spark, tables_dir, "text_lines", where=F.col("line").isNotNull()))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's tokens in order."""
    return line_tokens(read_log(spark, tables_dir, "text_lines"))


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per UTC hour of record time."""
    return hourly_counts(read_log(spark, tables_dir, "text_lines", where=F.col("line").isNotNull()))


def word_count_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words."""
    return top_words(read_log(spark, tables_dir, "text_lines", where=F.col("line").isNotNull()), 100)


# SQL (DuckDB) stating the results of the jobs above.

_TOKENS_SQL = """
CASE WHEN line IS NULL THEN NULL
     WHEN lower(line) = '' THEN ['']
     WHEN regexp_replace(lower(line), '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split_regex(regexp_replace(lower(line), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END
"""

TOKENIZE_LINES_SQL = f"""
SELECT log_offset, {_TOKENS_SQL} AS tokens FROM (SELECT DISTINCT * FROM text_lines)
"""

_WORDS_SQL = f"""
SELECT record_ts, unnest({_TOKENS_SQL}) AS word FROM (SELECT DISTINCT * FROM text_lines) WHERE line IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::VARCHAR AS count FROM ({_WORDS_SQL}) GROUP BY word
"""

HOURLY_WORD_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', record_ts)) AS window_start,
       date_trunc('hour', timezone('UTC', record_ts)) + INTERVAL 1 HOUR AS window_end,
       word, count(*) AS occurrences
FROM ({_WORDS_SQL}) GROUP BY ALL
"""
