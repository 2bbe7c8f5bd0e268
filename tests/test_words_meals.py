import pytest
from pyspark.sql import functions as F

from keyline.functions.text import tokens
from keyline.plans import meals, words
from tests.helpers import assert_same_rows

CASES = [
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.hourly_word_counts, words.HOURLY_WORD_COUNTS_SQL),
    (meals.profile_meal_parse, meals.PROFILE_MEAL_PARSE_SQL),
    (meals.current_favourite_meal, meals.CURRENT_FAVOURITE_MEAL_SQL),
    (meals.favourite_meal_count, meals.FAVOURITE_MEAL_COUNT_SQL),
    (meals.favourite_meal_changes, meals.FAVOURITE_MEAL_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_tokens_edge_cases(spark):
    lines = ["a b.", " a", "", "!!", "café x", "Äpfel", None, "apples grapes bananas"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [["a", "b"], ["", "a"], [""], [], ["caf", "x"], ["", "pfel"], None, ["apples", "grapes", "bananas"]]


def test_profile_line_edge_cases(spark):
    lines = ["U,goto-meal:A:B", "u,goto-meal:", "u,photo:x", "u,goto-meal::x", "u,GOTO-MEAL:x", "x,goto-meal:🇸🇪 meatballs"]
    df = spark.createDataFrame(list(enumerate(lines)), "log_offset long, line string")
    got = meals.parse(df).orderBy("log_offset").select("status", "user_name", "meal").collect()
    assert [tuple(r) for r in got] == [
        ("meal", "u", "a"),
        ("no_meal", None, None),
        ("other", None, None),
        ("meal", "u", ""),
        ("other", None, None),
        ("meal", "x", "🇸🇪 meatballs"),
    ]


def test_changes_example(spark):
    df = spark.createDataFrame(
        [(1, "u,goto-meal:a"), (2, "u,goto-meal:b")], "log_offset long, line string"
    )
    rows = meals.meal_changes(df).orderBy("log_offset", "step").collect()
    assert [(r.meal, r["count"]) for r in rows] == [("a", 1), ("a", 0), ("b", 1)]
    counts = {r.meal: r["count"] for r in meals.meal_counts(df).collect()}
    assert counts == {"a": "0", "b": "1"}


def test_top_words_contains_true_top(spark, tables):
    top = words.word_count_top_k(spark, tables).collect()
    exact = {r.word: int(r["count"]) for r in words.word_count(spark, tables).collect()}
    assert len(top) == min(100, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    chosen = {r.word for r in top}
    for w, c in exact.items():
        if c > kth:
            assert w in chosen
    for r in top:
        assert r.estimated_count == exact[r.word]
