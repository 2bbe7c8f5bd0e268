"""Runs of repeated words against a comparison of all words at all lags, on texts made up for the tests."""

import random

from keyline.llm.periodic_runs import periodic_runs, run_summary, without_repeats, word_runs


def all_runs(words, shortest):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - lag + 1):
            same = k + lag < len(words) and words[k] == words[k + lag]
            if same and start is None:
                start = k
            elif not same and start is not None:
                if k + lag - start >= max(shortest, 2 * lag):
                    found.setdefault((start, k + lag), lag)
                start = None
    return sorted(((start, end - start, lag) for (start, end), lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    source = random.Random(3)
    seen = 0
    for _ in range(1500):
        size, letters, shortest = source.randrange(160), source.choice([1, 2, 3, 5, 40]), source.choice([12, 12, 2, 5])
        words = [b"w%d" % source.randrange(letters) for _ in range(size)]
        if size and source.random() < 0.6:
            start, period = source.randrange(size), source.randrange(1, size + 1)
            for k in range(start + period, size):
                words[k] = words[k - period]
            if source.random() < 0.5:
                words[source.randrange(size)] = b"other"
        want = all_runs(words, shortest)
        assert list(map(tuple, word_runs(words, shortest).tolist())) == want
        seen += len(want)
        covered = {k for start, length, period in want for k in range(start + period, start + length)}
        assert without_repeats(words, word_runs(words, shortest)) == [w for k, w in enumerate(words) if k not in covered]
    assert seen > 3000


def test_runs_of_odd_rows(spark):
    loop = "start " + "one two three " * 5 + "end"
    texts = [None, "", " \n ", loop, loop, "a " * 200_000, "no word here comes twice"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {row["doc_id"]: row for row in periodic_runs(docs).collect()}
    assert [found[k]["collapsed"] for k in range(7)] == [
        "", "", "", "start one two three end", "start one two three end", "a", texts[6]]
    assert [tuple(run) for run in found[3]["runs"]] == [(1, 15, 3)] and found[0]["runs"] == []
    summary = {row["doc_id"]: row for row in run_summary(periodic_runs(docs)).collect()}
    assert tuple(summary[3])[1:6] == (1, 1, 15, 3, 5000) and tuple(summary[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
