import datetime as dt
import random

from keyline.plans import demand

USAGE = "day date, ingredient_name string, unit string, total_quantity long"
FIRST = dt.date(2026, 1, 5)


def _days(*numbers):
    return [FIRST + dt.timedelta(days=n) for n in numbers]


def test_forecasts_equal_a_plain_calculation(spark):
    chance = random.Random(7)
    used = {(name, unit, n): chance.randrange(90) for name, unit in (("egg", None), ("egg", "g"), (None, "g"))
            for n in range(31) if chance.random() < 0.6}
    used |= {("egg", "g", 0): 5, ("egg", "g", 30): 8, ("new", "g", 29): 4}
    rows = [(_days(n)[0], name, unit, q) for (name, unit, n), q in used.items()]
    rows += [(None, "egg", "g", 1000), (_days(3)[0], "null", "g", None)]
    got = {(r.origin, r.ingredient_name, r.unit, r.day): (round(r.predicted, 9), r.actual)
           for r in demand.forecast(spark.createDataFrame(rows, USAGE), mean_weeks=3).collect()}
    want = {}
    for origin in (23, 30):
        for name, unit in {key[:2] for key in used if key[2] <= origin} | {("null", "g")}:
            past = [used.get((name, unit, n), 0) for n in range(origin + 1)]
            for n in range(origin + 1, origin + 8):
                alike = past[n % 7::7]
                predicted = (sum(alike) + 3 * sum(past) / len(past)) / (len(alike) + 3)
                actual = used.get((name, unit, n), 0) if origin == 23 else None
                want[_days(origin)[0], name, unit, _days(n)[0]] = (round(predicted, 9), actual)
    assert got == want


def test_weekdays_are_learnt(spark):
    # Twelve weeks in which the weekend needs five times as much.
    rows = [(day, "egg", "g", 500 if day.weekday() > 4 else 100) for day in _days(*range(84))]
    error = demand.forecast_error(demand.forecast(spark.createDataFrame(rows, USAGE))).collect()
    assert len(error) == 1 and error[0].actual == 1500 and error[0].error < 0.5 * error[0].mean_error


def test_short_and_empty_histories(spark):
    rows = [(day, "egg", "g", 1) for day in _days(0, 6)]
    got = demand.forecast(spark.createDataFrame(rows, USAGE)).collect()
    assert len(got) == 7 and all(r.origin == _days(6)[0] and r.actual is None for r in got)
    assert demand.forecast(spark.createDataFrame([(None, "egg", "g", 1)], USAGE)).isEmpty()
