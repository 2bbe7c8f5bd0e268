"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Steps of the hash scale on which a source's extra copies are chosen.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_step(seed: int, *columns: Column) -> Column:
    """A document's place on the scale of ``STEPS`` equal steps, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(STEPS)).cast("int")


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 most: float = MOST_REPEATS) -> DataFrame:
    """How often each source's documents repeat: source, source_size, target, whole, below.

    ``sizes`` has source, step (`hash_step`) and size.  Sources in code-point order, null last, take the
    weights in turn and share ``share`` times all words.  A target stops at ``most`` times its source's
    size, and the others share what is left by weight.  Each document comes ``whole`` times, and once more
    if its step is less than ``below``: the fraction of the steps that brings the words taken nearest to the
    target, so that every document has the fraction as its chance.

    Steps are summed before the shuffle, at most ``STEPS`` rows for a source however large it is.  The
    windows without a partition run over one row per source.
    """
    steps = staged(sizes.groupBy("source", "step").agg(F.sum("size").alias("size")), "source_steps")
    weight_list = F.array(*(F.lit(float(weight)) for weight in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        steps.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(
            weight_list, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    # Sources reach their cap in the order of fill: level is the share per weight once those before are full.
    in_order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    leveled = sources.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    targets = leveled.select(
        "source", "source_size",
        F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = targets.withColumn("whole", F.floor(rate).cast("int"))
    extra = F.col("target") - F.col("whole") * F.col("source_size")
    so_far = F.sum("size").over(Window.partitionBy("s").orderBy("step"))
    gaps = (
        steps.select(F.col("source").alias("s"), "step", "size")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .select("source", "step", F.abs(so_far - extra).alias("miss"), extra.alias("extra"))
    )
    nearest = gaps.groupBy(F.col("source").alias("s")).agg(
        F.min(F.struct("miss", "step")).alias("best"), F.max("extra").alias("extra"))
    below = F.when(F.col("best.miss") < F.col("extra"), F.col("best.step") + 1).otherwise(0)
    return (
        targets.join(nearest.select("s", below.alias("below")), F.col("s").eqNullSafe(F.col("source")))
        .select("source", "source_size", "target", "whole", "below")
    )


def copies_taken(docs: DataFrame, seed: int = 17, **mix) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    A null or empty text has size 0 and repeats as its source does; a source without words keeps each
    document once.  Rows repeated with one id and text get the same copies.  Columns of ``docs`` that have
    one of the new names are replaced.
    """
    plain = docs.drop("size", "source_size", "target", "copies")
    step = hash_step(seed, F.col("doc_id"), F.col("text"))
    sizes = plain.select("source", step.alias("step"), word_count(F.col("text")).alias("size"))
    # Written first, so that Spark knows its size and spares the documents a shuffle if it is small.
    rates = staged(source_rates(sizes, **mix), "source_rates").select(F.struct("*").alias("_rate"))
    return (
        plain.join(rates, F.col("source").eqNullSafe(F.col("_rate.source")))
        .withColumns({
            "size": word_count(F.col("text")), "source_size": F.col("_rate.source_size"),
            "target": F.col("_rate.target"),
            "copies": F.col("_rate.whole") + F.when(step < F.col("_rate.below"), 1).otherwise(0)})
        .drop("_rate")
    )


def mixed(docs: DataFrame, **mix) -> DataFrame:
    """The mix itself: each document as many times as its source's rate asks, with the columns of ``docs``."""
    taken = copies_taken(docs.select(F.struct("*").alias("_doc"), "doc_id", "text", "source"), **mix)
    return taken.select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    taken = copies_taken(read_documents(spark, tables_dir).select("doc_id", "text", "source"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
