"""Removal of passages that repeat, found as windows of consecutive sentences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents, staged

WINDOW = 3
#: A repeated passage goes if it has more words than this or so many whole lines.
PASSAGE_WORDS, PASSAGE_LINES = 50, 3
WHITE = " \t\n\v\f\r"
# The first two conditions are quick and rule out most places.
SENTENCE_START = r"""(?<=\s)(?=\S)(?<=[.!?…]["'”’»)]{0,2}\s{1,4})"""


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sentences(text: Column) -> Column:
    """The sentences of a text with their line numbers; no sentence goes beyond its line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
        F.split(line, SENTENCE_START), lambda one: F.struct(at.alias("line"), one.alias("text")))))


def _word_count(text: Column) -> Column:
    return F.size(F.split(text, r"\s+"))


def _windows(text: Column) -> Column:
    """Windows of three consecutive sentences, and of one or two if they are long enough for a passage.

    Each has the numbers of its first and last sentence and two hashes.  Blank lines don't count, and white space
    around a sentence doesn't matter.
    """
    # Without line breaks and other white space at its ends, equal sentences hash alike.
    bare = F.transform(_sentences(text), lambda one, at: F.struct(
        at.alias("at"), F.btrim(one["text"], F.lit(WHITE)).alias("text")))
    full = F.transform(F.filter(bare, lambda one: one["text"] != ""), lambda one: F.struct(
        one["at"].alias("at"), F.xxhash64(one["text"]).alias("a"), F.xxhash64(F.lit(1), one["text"]).alias("b"),
        # No text has more words than white space and one; the words of long ones only are counted.
        (F.length(one["text"]) - F.length(F.translate(one["text"], WHITE, "")) + 1).alias("most_words"),
        one["text"].alias("text")))

    def windows(full: Column, size: int) -> Column:
        starts = F.when(F.size(full) >= size, F.sequence(F.lit(0), F.size(full) - size)).otherwise(F.array().cast("array<int>"))
        if size < WINDOW:
            def total(start: Column, count: Callable[[Column], Column]) -> Column:
                return sum((count(F.get(full, start + k)) for k in range(size)), F.lit(0))

            starts = F.filter(starts, lambda start: (total(start, lambda one: one["most_words"]) > PASSAGE_WORDS)
                              & (total(start, lambda one: _word_count(one["text"])) > PASSAGE_WORDS))

        def window(start: Column) -> Column:
            inside = [F.get(full, start + k) for k in range(size)]
            return F.struct(
                inside[0]["at"].alias("first"), inside[-1]["at"].alias("last"),
                F.xxhash64(*(one["a"] for one in inside)).alias("a"),
                F.xxhash64(*(one["b"] for one in inside)).alias("b"))

        return F.transform(starts, window)

    return _bound(full, lambda full: F.concat(*(windows(full, size) for size in range(1, WINDOW + 1))))


def _without(text: Column, covered: Column) -> Column:
    """What is left of a text without the passages that windows cover, and the number of lines that lost text."""

    def passages(numbers: Column) -> Column:
        """First and last of each row of consecutive numbers."""
        firsts = F.filter(numbers, lambda one, k: F.coalesce(F.get(numbers, F.when(k > 0, k - 1)) != one - 1, F.lit(True)))
        lasts = F.filter(numbers, lambda one, k: F.coalesce(F.get(numbers, k + 1) != one + 1, F.lit(True)))
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))

    def inside(sentences: Column, passage: Column) -> Column:
        return F.slice(sentences, passage["first"] + 1, passage["last"] - passage["first"] + 1)

    def long_enough(sentences: Column, passage: Column) -> Column:
        full = F.filter(inside(sentences, passage), lambda one: F.btrim(one["text"], F.lit(WHITE)) != "")
        before = F.get(sentences, F.when(passage["first"] > 0, passage["first"] - 1))["line"]
        after = F.get(sentences, passage["last"] + 1)["line"]
        # A line that the passage fills only in part doesn't count.
        whole = F.filter(F.array_distinct(full["line"]), lambda line: ~line.eqNullSafe(before) & ~line.eqNullSafe(after))
        words = F.aggregate(full, F.lit(0), lambda total, one: total + _word_count(F.btrim(one["text"], F.lit(WHITE))))
        return (F.size(whole) >= PASSAGE_LINES) | (words > PASSAGE_WORDS)

    def joined(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda one, k: F.when(
            F.get(kept, F.when(k > 0, k - 1))["line"] != one["line"], F.concat(F.lit("\n"), one["text"]))
            .otherwise(one["text"])), "")

    def left(sentences: Column, gone: Column) -> Column:
        # What stays lies between the end of one passage and the start of the next.
        stays = F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: F.struct(
            F.coalesce(F.get(gone, F.when(k > 0, k - 1))["last"] + 1, F.lit(0)).alias("first"),
            F.coalesce(F.get(gone, k)["first"], F.size(sentences)).alias("end")))
        kept = F.flatten(F.transform(stays, lambda span: F.slice(
            sentences, span["first"] + 1, span["end"] - span["first"])))
        lines = F.array_distinct(F.flatten(F.transform(gone, lambda passage: inside(sentences, passage)["line"])))
        return F.struct(_bound(kept, joined).alias("text"), F.size(lines).alias("removed_lines"))

    numbers = F.sort_array(F.array_distinct(F.flatten(F.transform(
        covered, lambda one: F.sequence(one["first"], one["last"])))))
    return _bound(_sentences(text), lambda sentences: _bound(
        F.filter(_bound(numbers, passages), lambda passage: long_enough(sentences, passage)),
        lambda gone: left(sentences, gone)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document or place has.

    A passage is made of whole sentences and has more than fifty words, or fills three or more lines.  Windows of
    three consecutive sentences, and of one or two with more than fifty words, are compared across all documents.
    The first occurrence by (doc_id, sentence) stays; what later ones cover goes, where overlapping and adjoining
    windows together are long enough.  The column removed_lines counts the lines that lost text.  Rows with the
    same id and text count as one occurrence and stay alike.  A null text stays null, and a column removed_lines
    of the input is replaced.

    Counting windows combines before its shuffle, and only windows that occur twice are joined back, so a very
    common passage is one row there; Spark splits its partition on the other side.
    """
    docs = docs.drop("removed_lines")
    text_key = F.xxhash64("text")
    # Texts are cut and hashed once; both passes over the windows read what was written.
    hashed = staged(docs.select("doc_id", text_key.alias("text_key"), _windows(F.col("text")).alias("windows")), "windows")
    occurrences = hashed.select("doc_id", "text_key", F.inline("windows"))
    place = F.struct("doc_id", "text_key", "first")
    repeated = staged(
        occurrences.groupBy("a", "b").agg(F.min(place).alias("kept"), F.count("*").alias("times"))
        .where("times > 1").select("a", "b", "kept"), "repeated_windows")
    later = occurrences.join(repeated, ["a", "b"]).where(place != F.col("kept"))
    covered = later.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("covered"))

    rows = docs.withColumn("_row", F.struct("doc_id", text_key.alias("text_key"))) \
        .join(covered.select(F.struct("doc_id", "text_key").alias("_key"), F.col("covered").alias("_covered")),
              F.col("_row").eqNullSafe(F.col("_key")), "left")
    return (
        rows.withColumn("_left", F.when(F.col("_covered").isNotNull(), _without(F.col("text"), F.col("_covered"))))
        .withColumn("removed_lines", F.coalesce("_left.removed_lines", F.lit(0)))
        .withColumn("text", F.coalesce("_left.text", "text"))
        .drop("_row", "_key", "_covered", "_left")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated passages removed: doc_id, removed_lines, text."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "removed_lines", "text")
