"""Sequential per-key processing for logic that depends on every earlier event.

Some rules cannot be written as set operations: whether a late event is
dropped depends on which earlier events were dropped.  :func:`process_keyed`
hash-partitions the rows by key, sorts each partition by key and order (an
external sort that spills), and streams the sorted rows through a
:class:`KeyedProcessor` in Arrow batches.  Only the processor's state for the
current key is held in memory, never the key's whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


class KeyedProcessor:
    """Handles one key at a time; rows arrive in order.  Override the hooks."""

    def start(self, key) -> None:  # a new key begins
        pass

    def process(self, key, row: dict) -> list[dict]:
        return []

    def finish(self, key) -> list[dict]:  # the key's rows are done
        return []


def process_keyed(
    df: DataFrame,
    *,
    key: str | list[str],
    order: list[str],
    make_processor: Callable[[], KeyedProcessor],
    schema: str,
    columns: list[str],
) -> DataFrame:
    """Run a :class:`KeyedProcessor` over each key's rows in ``order``.

    ``schema`` is the DDL of the emitted rows and ``columns`` their names in
    order.  Rows with a null key are processed as one key.  With several key
    columns, the processor gets a key as a tuple of their values.
    """
    keys = [key] if isinstance(key, str) else key

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = make_processor()
        current = object()
        started = False
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_dict("records"):
                k = row[key] if isinstance(key, str) else tuple(row[name] for name in keys)
                if not started or k != current:
                    if started:
                        out.extend(proc.finish(current))
                    proc.start(k)
                    current, started = k, True
                out.extend(proc.process(k, row))
            if out:
                yield pd.DataFrame(out, columns=columns)
        if started:
            tail = proc.finish(current)
            if tail:
                yield pd.DataFrame(tail, columns=columns)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
