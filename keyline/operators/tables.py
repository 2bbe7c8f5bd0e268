"""Tables from update logs: latest value per key and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators.ordered import Blocks, Running, running, time_block


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is last in ``order`` (an upsert table).

    Uses ``max_by`` in a hash aggregate, so a hot key is reduced map-side
    before the shuffle instead of being sorted on one task.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def with_validity(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    *,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    block_ms: Blocks = 86_400_000,
) -> DataFrame:
    """Give every record of a key the interval until the key's next record.

    Records are ordered by ``(ts, tiebreak)``; ``valid_to`` is the ``ts`` of
    the next record of the key, or null for the last one.
    """
    nxt = running(
        df,
        [Running(valid_to, ts, "min", include_self=False)],
        [key],
        [ts, tiebreak],
        time_block(ts, block_ms),
        reverse=True,
    )
    return nxt.withColumn(valid_from, F.col(ts))
