import random

import pytest
from pyspark.sql import functions as F


def test_small_cases(spark):
    # Cases from the rating job's own tests and from the rounding rule.
    from keyline.functions.numbers import mean_round_up

    df = spark.createDataFrame([(4, 3), (-4, 3), (11, 10), (0, 2), (8, 3)], "s long, n long")
    got = [r[0] for r in df.select(mean_round_up(F.col("s"), F.col("n"))).collect()]
    assert got == [1.34, -1.34, 1.1, 0.0, 2.67]
