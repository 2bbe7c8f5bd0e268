"""Running aggregates along a key's order that stay safe under hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task.  When one key holds a third of a log, that task holds a third of
the data.  :func:`running` splits each key's order into *blocks* (ranges of
the order column, e.g. offset ranges or time ranges) and computes

* the running aggregate inside each ``(key, block)`` with a window, and
* the aggregate of all *earlier* blocks of the key from a small per-block
  table (one row per key and block), which is carried into the block.

The per-block table has one row per key and block, so its size depends on
the span of the order column and the block size, not on the row count.  The
result is exact, and a task holds at most one block of one key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = "_block"

#: How time (or a log) is cut into blocks: a length in milliseconds (offsets), or the first ones of all blocks but the first.
Blocks = int | list[int]
#: Rows of a balanced block, and tasks for each.
BLOCK_ROWS = 2_000_000
BLOCK_TASKS = 4


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` = ``how`` of ``value`` along the order.

    ``how`` is one of ``max``, ``min``, ``sum``, ``count`` or ``last`` (the
    latest non-null value).  ``include_self`` decides whether the current row
    takes part; with ``peers`` the rows equal to it in the order take part too.
    """

    out: str
    value: str | Column
    how: str
    include_self: bool = True

    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value


def offset_block(offset: str = "log_offset", blocks: Blocks = 1 << 20) -> Column:
    """Blocks of consecutive offsets, of one length or between given limits (see :func:`balanced_offsets`)."""
    return millis_block(F.col(offset), blocks)


def time_block(ts: str | Column, blocks: Blocks) -> Column:
    """Blocks of a timestamp column, of one length or between given limits (see :func:`balanced_blocks`)."""
    return millis_block(F.unix_millis(F.col(ts) if isinstance(ts, str) else ts), blocks)


def millis_block(ms: Column, blocks: Blocks) -> Column:
    """:func:`time_block` of a time in milliseconds."""
    if isinstance(blocks, int):
        return F.floor(ms / F.lit(blocks))
    limits = F.lit(blocks)
    # Binary search for the number of limits that aren't after the time.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(blocks).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(limits, below + step - 1) <= ms, below + step).otherwise(below)).cast("long")


def _within(how: str, v: Column, w) -> Column:
    if how == "max":
        return F.max(v).over(w)
    if how == "min":
        return F.min(v).over(w)
    if how == "sum":
        return F.sum(v).over(w)
    if how == "count":
        return F.count(v).over(w)
    if how == "last":
        return F.last(v, ignorenulls=True).over(w)
    raise ValueError(f"unknown running aggregate {how!r}")


def _per_block(how: str, v: Column, order_struct: Column, reverse: bool) -> Column:
    if how == "max":
        return F.max(v)
    if how == "min":
        return F.min(v)
    if how == "sum":
        return F.sum(v)
    if how == "count":
        return F.count(v)
    if how == "last":
        key = F.when(v.isNotNull(), order_struct)
        return F.min_by(v, key) if reverse else F.max_by(v, key)
    raise ValueError(how)


def _across(how: str, v: Column, w) -> Column:
    if how in ("max",):
        return F.max(v).over(w)
    if how == "min":
        return F.min(v).over(w)
    if how in ("sum", "count"):
        return F.sum(v).over(w)
    if how == "last":
        return F.last(v, ignorenulls=True).over(w)
    raise ValueError(how)


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(carry, inner)
    if how == "min":
        return F.least(carry, inner)
    if how in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if how == "last":
        return F.coalesce(inner, carry)
    raise ValueError(how)


def running(
    df: DataFrame,
    specs: list[Running],
    keys: list[str],
    order: list[str],
    block: Column | None,
    *,
    reverse: bool = False,
    peers: bool = False,
    keep_block: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates along ``order`` within ``keys``.

    ``block`` must never decrease along ``order`` (use :func:`offset_block`
    or :func:`time_block` on the first order column).  With ``reverse`` the
    aggregates run from the end backwards (e.g. "the next value").  ``keys``
    may be empty for one global order; then only the small per-block table is
    ordered on one task.  Key columns must not be null.  ``tasks`` is the number
    of tasks that blocks are dealt to, if not Spark's own (see :func:`enough_tasks`).
    """
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    order_struct = F.struct(*[F.col(c) for c in order])
    part = [*keys, BLOCK]
    # A block column left by an earlier call is reused, so that Spark keeps the
    # partitioning on (keys, block) and does not shuffle the rows again.
    data = df if block is None else df.withColumn(BLOCK, block)

    w = Window.partitionBy(*part).orderBy(*sort)
    frames = {}
    for s in specs:
        if peers:
            if not s.include_self:
                raise ValueError("peers requires include_self")
            frames[s.out] = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        else:
            frames[s.out] = w.rowsBetween(
                Window.unboundedPreceding, 0 if s.include_self else -1
            )

    per_block = data.groupBy(*part).agg(
        *[_per_block(s.how, s.column(), order_struct, reverse).alias(f"_b_{s.out}") for s in specs]
    )
    wb = Window.orderBy(F.col(BLOCK).desc() if reverse else F.col(BLOCK).asc())
    if keys:
        wb = Window.partitionBy(*keys).orderBy(
            F.col(BLOCK).desc() if reverse else F.col(BLOCK).asc()
        )
    wb = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *part, *[_across(s.how, F.col(f"_b_{s.out}"), wb).alias(f"_c_{s.out}") for s in specs]
    )

    dealt = data if tasks is None else data.repartition(tasks, *part)
    joined = dealt.join(carry, on=part, how="left")
    out = joined
    for s in specs:
        inner = _within(s.how, s.column(), frames[s.out])
        out = out.withColumn(s.out, _combine(s.how, F.col(f"_c_{s.out}"), inner))
    out = out.drop(*[f"_c_{s.out}" for s in specs])
    return out if keep_block else out.drop(BLOCK)


def enough_tasks(spark: SparkSession, rows: int) -> int | None:
    """Tasks for sorting ``rows`` rows in bounded memory each, or none if Spark's own number of them is enough."""
    tasks = -(-rows * BLOCK_TASKS // BLOCK_ROWS)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def block_rows(blocks: Blocks) -> int:
    """About how many rows balanced blocks were made for, or 0 for blocks of one length."""
    return 0 if isinstance(blocks, int) else (len(blocks) + 1) * BLOCK_ROWS


def balanced_blocks(df: DataFrame, ts: str, *, rows_per_block: int = BLOCK_ROWS, most: int = 4096) -> Blocks:
    """Time blocks that hold about ``rows_per_block`` rows of ``df`` each, however unevenly its times are spread.

    A small aggregate gives the count and time span.  Where more than one block is needed, their limits are approximate
    quantiles of all times, at most ``most``, so a burst is cut into many blocks and a stray time far away costs nothing.
    """
    return _balanced(df, F.unix_millis(F.col(ts)), 86_400_000, rows_per_block, most)


def balanced_offsets(
    df: DataFrame, offset: str = "log_offset", *, rows_per_block: int = BLOCK_ROWS, most: int = 4096
) -> Blocks:
    """:func:`balanced_blocks` of offsets.  Offsets may have gaps, so blocks of one length could hold a few rows each."""
    return _balanced(df, F.col(offset), 1 << 20, rows_per_block, most)


def _balanced(df: DataFrame, place: Column, least: int, rows_per_block: int, most: int) -> Blocks:
    rows, first, last = df.agg(F.count(place), F.min(place), F.max(place)).first()
    count = min(most, -(-rows // rows_per_block))
    if count < 2:
        return max(last - first, least) + 1 if rows else least
    shares = [k / count for k in range(1, count)]
    limits = df.agg(F.percentile_approx(place, shares, 10 * count)).first()[0]
    return sorted(set(limits))
