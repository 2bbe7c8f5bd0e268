"""Favourite meals from raw profile-update lines ``<user>,<field>:<value>``.

A line sets the user's favourite meal when it contains ``,goto-meal:``; see
:mod:`keyline.functions.text` for the parsing rules.  The favourite of a user
is the meal of their accepted line with the highest offset, and counts per
meal retract a user from their old meal when they pick a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.text import MEAL_FIELD, meal_name, meal_status, meal_user
from keyline.operators.ordered import Running, offset_block, running
from keyline.operators.tables import latest_per_key
from keyline.session import materialize
from keyline.sources.logs import read_log


def parse(updates: DataFrame) -> DataFrame:
    """``log_offset, user_name, meal, status`` for every non-null line."""
    status = meal_status(F.col("line"))
    ok = status == "meal"
    return updates.where(F.col("line").isNotNull()).select(
        "log_offset",
        F.when(ok, meal_user(F.col("line"))).alias("user_name"),
        F.when(ok, meal_name(F.col("line"))).alias("meal"),
        status.alias("status"),
    )


def accepted(updates: DataFrame) -> DataFrame:
    return parse(updates).where(F.col("status") == "meal").select("log_offset", "user_name", "meal")


def current_meals(updates: DataFrame) -> DataFrame:
    """Each user's latest accepted meal and its offset (an upserted table)."""
    return latest_per_key(accepted(updates), ["user_name"], ["log_offset"]).select(
        "user_name", "meal", "log_offset"
    )


def meal_counts(updates: DataFrame) -> DataFrame:
    """Users per current favourite meal; meals nobody holds any more stay at 0."""
    acc = accepted(updates)
    current = latest_per_key(acc, ["user_name"], ["log_offset"])
    held = current.groupBy("meal").agg(F.count(F.lit(1)).alias("_n"))
    ever = acc.select("meal").distinct()
    return ever.join(held, "meal", "left").select(
        "meal", F.coalesce(F.col("_n"), F.lit(0)).cast("string").alias("count")
    )


def meal_changes(updates: DataFrame, *, block_offsets: int = 1 << 20) -> DataFrame:
    """The changelog of meal counts: a removal and an addition per accepted line.

    The user's previous meal comes from a block-carried 'last value' per user,
    and each meal's count is a block-carried running sum of +1/-1 steps in
    ``(log_offset, step)`` order, so neither a busy user nor a popular meal
    is handled by a single task.
    """
    return meal_changes_of_accepted(accepted(updates), block_offsets=block_offsets)


def meal_changes_of_accepted(acc: DataFrame, *, block_offsets: int = 1 << 20) -> DataFrame:
    """:func:`meal_changes` from already accepted ``log_offset, user_name, meal`` rows."""
    with_prev = running(
        acc,
        [Running("_prev", "meal", "last", include_self=False)],
        ["user_name"],
        ["log_offset"],
        offset_block("log_offset", block_offsets),
    )
    removal = with_prev.where(F.col("_prev").isNotNull()).select(
        "log_offset", F.lit(0).alias("step"), F.col("_prev").alias("meal"), F.lit(-1).alias("_d")
    )
    addition = with_prev.select("log_offset", F.lit(1).alias("step"), "meal", F.lit(1).alias("_d"))
    steps = removal.unionByName(addition)
    counted = running(
        steps,
        [Running("count", "_d", "sum")],
        ["meal"],
        ["log_offset", "step"],
        offset_block("log_offset", block_offsets),
    )
    return counted.select("log_offset", "step", "meal", F.col("count").cast("long").alias("count"))


# Jobs over a folder of log tables.


def _meal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines that can set a meal, read before redeliveries are removed (a pushed-down filter)."""
    return read_log(spark, tables_dir, "profile_updates", where=F.col("line").contains(MEAL_FIELD))


def profile_meal_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed profile lines with a status for quarantining rejects."""
    return parse(read_log(spark, tables_dir, "profile_updates"))


def current_favourite_meal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest favourite meal."""
    return current_meals(_meal_lines(spark, tables_dir))


def favourite_meal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per favourite meal, as text, keeping meals at zero."""
    return meal_counts(_meal_lines(spark, tables_dir))


def favourite_meal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of favourite-meal counts.

    The meal lines are parsed and checkpointed once: both running passes and
    their per-block tables read them.
    """
    lines = _meal_lines(spark, tables_dir).select("log_offset", "line")
    parsed = materialize(parse(lines).where(F.col("status") == "meal").select("log_offset", "user_name", "meal"))
    return meal_changes_of_accepted(parsed)


# SQL (DuckDB) stating the results of the jobs above.

PROFILE_MEAL_PARSE_SQL = """
WITH p AS (SELECT DISTINCT * FROM profile_updates WHERE line IS NOT NULL),
s AS (SELECT log_offset, line, string_split(line, ':') AS parts,
        CASE WHEN NOT contains(line, ',goto-meal:') THEN 'other'
             WHEN len(list_filter(string_split(line, ':')[2:], lambda x: x <> '')) > 0 THEN 'meal'
             ELSE 'no_meal' END AS status
      FROM p)
SELECT log_offset,
  CASE WHEN status = 'meal' THEN lower(split_part(line, ',', 1)) END AS user_name,
  CASE WHEN status = 'meal' THEN lower(parts[2]) END AS meal,
  status
FROM s
"""

_ACCEPTED_SQL = f"SELECT log_offset, user_name, meal FROM ({PROFILE_MEAL_PARSE_SQL}) WHERE status = 'meal'"

CURRENT_FAVOURITE_MEAL_SQL = f"""
SELECT user_name, arg_max(meal, log_offset) AS meal, max(log_offset) AS log_offset
FROM ({_ACCEPTED_SQL}) GROUP BY user_name
"""

FAVOURITE_MEAL_COUNT_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}), cur AS ({CURRENT_FAVOURITE_MEAL_SQL})
SELECT m.meal, (SELECT count(*) FROM cur WHERE cur.meal = m.meal)::VARCHAR AS count
FROM (SELECT DISTINCT meal FROM a) m
"""

FAVOURITE_MEAL_CHANGES_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
p AS (SELECT *, lag(meal) OVER (PARTITION BY user_name ORDER BY log_offset) AS prev FROM a),
d AS (SELECT log_offset, 0 AS step, prev AS meal, -1 AS delta FROM p WHERE prev IS NOT NULL
      UNION ALL SELECT log_offset, 1 AS step, meal, 1 AS delta FROM p)
SELECT log_offset, step, meal,
  sum(delta) OVER (PARTITION BY meal ORDER BY log_offset, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM d
"""
