"""Ingredient demand: how much of each ingredient the coming week's orders will use.

Demand is forecast per series, one ingredient name and unit, from the daily usage of :mod:`keyline.plans.sales`.  A day
without use counts as zero.  Forecasts start from two origins: the last known day, and a week before it, where what was used
since then tests them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans.sales import ingredient_usage_daily
from keyline.session import materialize

HORIZON = 7
#: Weeks that the mean of all days weighs beside the days of the forecast's own weekday.
MEAN_WEEKS = 8.0
FORECAST_COLUMNS = ["origin", "ingredient_name", "unit", "day", "predicted", "actual"]


def forecast(usage: DataFrame, *, mean_weeks: float = MEAN_WEEKS) -> DataFrame:
    """The predicted use of each series on the seven days after each origin, beside the actual use and the plain mean.

    ``usage`` has day, ingredient_name, unit and total_quantity; rows without a day take no part, and a null quantity is
    zero.  A prediction is the mean use on its weekday so far, drawn towards the mean of all days as if that had been
    seen for ``mean_weeks`` weeks: short histories say little about weekdays.

    One aggregate per series and origin sums what is needed for all seven days, so rows are reduced before the only
    shuffle and no calendar of empty days is built.  A usage without days gives no rows.
    """
    dated = usage.where(F.col("day").isNotNull())
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return dated.sparkSession.createDataFrame(
            [], "origin date, ingredient_name string, unit string, day date, predicted double, actual bigint, mean double")
    origins = [F.lit(last)] if (last - first).days < HORIZON else [F.date_sub(F.lit(last), HORIZON), F.lit(last)]
    rows = dated.select("ingredient_name", "unit", "day", F.coalesce("total_quantity", F.lit(0)).alias("_used"),
                        F.explode(F.array(*origins)).alias("origin"))

    age = F.datediff("origin", "day")  # negative after the origin
    known = age >= 0
    sums = rows.groupBy("origin", "ingredient_name", "unit").agg(
        F.count_if(known).alias("_known"),
        F.sum(F.when(known, F.col("_used"))).alias("_total"),
        *[F.sum(F.when(known & ((age + k) % 7 == 0), F.col("_used"))).alias(f"_weekday{k}") for k in range(1, HORIZON + 1)],
        *[F.sum(F.when(age == -k, F.col("_used"))).alias(f"_actual{k}") for k in range(1, HORIZON + 1)],
    ).where("_known > 0")

    days_known = F.datediff("origin", F.lit(first)) + 1
    ahead = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.coalesce(f"_weekday{k}", F.lit(0)).alias("weekday"),
                 F.coalesce(f"_actual{k}", F.lit(0)).cast("long").alias("actual"))
        for k in range(1, HORIZON + 1)]))
    daily = sums.select("origin", "ingredient_name", "unit", (F.col("_total") / days_known).alias("mean"), ahead.alias("_a"))
    weeks = F.floor((days_known - 1 + F.col("_a.k")) / 7)
    predicted = (F.col("_a.weekday") + mean_weeks * F.col("mean")) / (weeks + mean_weeks)
    return daily.select(
        "origin", "ingredient_name", "unit", F.date_add("origin", F.col("_a.k")).alias("day"),
        predicted.alias("predicted"), F.when(F.col("origin") < F.lit(last), F.col("_a.actual")).alias("actual"), "mean")


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """The test week's total error, beside that of predicting the plain mean: origin, actual, error, mean_error."""
    return forecasts.where(F.col("actual").isNotNull()).groupBy("origin").agg(
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("mean") - F.col("actual"))).alias("mean_error"))


# Jobs over a folder of log tables.


def ingredient_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual use of each ingredient, for the last known week and the coming one."""
    return forecast(materialize(ingredient_usage_daily(spark, tables_dir))).select(*FORECAST_COLUMNS)


def forecast_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The forecasts, and the error of the test week."""
    forecasts = materialize(forecast(materialize(ingredient_usage_daily(spark, tables_dir))))
    return {"": forecasts.select(*FORECAST_COLUMNS), "error": forecast_error(forecasts)}
