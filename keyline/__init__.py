"""keyline: Spark jobs for keyed event logs and the tables derived from them.

The package turns raw, at-least-once delivered logs (ratings, product updates,
text lines, binary truck orders, meal orders, delivery trips and deep-fryer
readings) into typed tables, running aggregates, changelogs, as-of and
interval joins, windows and sessions.  Every job is a plain function over
Spark DataFrames; the streaming forms live in :mod:`keyline.streaming`.

Layout:

* :mod:`keyline.sources`   -- reading logs, decoding wire formats, writing outputs
* :mod:`keyline.functions` -- column expressions (tokens, rounding, headers, money)
* :mod:`keyline.operators` -- reusable operators (latest-per-key, running totals,
  as-of join, interval join, sessions, keyed processing)
* :mod:`keyline.plans`     -- the business jobs, one module per domain
* :mod:`keyline.streaming` -- Structured Streaming forms with checkpoints
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]


def _ship_code_with_closures() -> None:
    """Pickle this package's functions by value when Spark ships them to Python workers.

    Pandas UDFs, ``mapInPandas`` and stateful functions defined here then run
    on executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_closures()
