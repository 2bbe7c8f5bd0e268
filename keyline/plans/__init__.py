"""Business jobs, one module per domain.

Each module has DataFrame-level functions (``DataFrame -> DataFrame``) and
job functions taking ``(spark, tables_dir)`` that read the domain's log
tables from ``tables_dir`` and return the result DataFrame.
"""
