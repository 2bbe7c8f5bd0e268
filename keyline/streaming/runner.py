"""Running streaming queries until the input is consumed, with restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from keyline.session import use_disk_state_store


def run_available(start: Callable[[], StreamingQuery]) -> None:
    """Start a query (with an ``availableNow`` trigger), wait for it to finish, stop it."""
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        use_disk_state_store(active)
    q = start()
    try:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    finally:
        q.stop()


def run_with_restarts(start: Callable[[], StreamingQuery], *, runs: int = 2) -> None:
    """Run the query ``runs`` times against the same checkpoint.

    Later runs resume from the checkpoint: they process only what arrived
    since, and replay an unfinished batch into the same output folder.
    """
    for _ in range(runs):
        run_available(start)


def run_for(start: Callable[[], StreamingQuery], *, seconds: int) -> None:
    """Run a continuously triggered query until it has read its input, then for ``seconds`` more, and stop it."""
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        use_disk_state_store(active)
    q = start()
    try:
        while not q.awaitTermination(1):
            progress = q.lastProgress
            if progress and progress["numInputRows"] == 0:
                break
        q.awaitTermination(seconds)
        if q.exception() is not None:
            raise q.exception()
    finally:
        q.stop()
