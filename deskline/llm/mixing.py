"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled line.  A document's virtual finish
time is the number of words that its source has sent up to and including it,
divided by the source's target; a source that must be repeated goes through its
line again.  All documents are then taken in order of finish time until the
total budget is spent, so at any moment each source has sent its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.running_totals import balanced_buckets, running_total
from deskline.llm.tables import broadcast_if_small
from deskline.session import ensure_checkpoint_dir


def _source_key() -> Column:
    """The source as a value that is never null; the null source differs from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def cycling_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn.  One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def share_budget(weighted: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target``: the budget (all sizes together) shared by weight, at most ``most_repeats`` times a source's size.

    What a source cannot use goes to the others by weight, until none is above
    its limit.  Sources reach their limit in order of limit over weight, so the
    level at which sharing settles follows from running sums over that order.
    """
    limit = F.col("source_size") * most_repeats
    by_level = Window.orderBy(limit / F.col("weight"), "__source")
    full = F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(full, F.lit(0))) / open_weight
    levels = weighted.withColumn("__level", level)
    # The level rises while sources are at their limit and falls after, so it settles at its highest.
    settled = F.coalesce(F.max("__level").over(Window.partitionBy()), F.lit(0.0))
    return (levels.withColumn("target", F.least(limit.cast("double"), settled * F.col("weight"))).drop("__level"))


def mix_sources(docs: DataFrame, most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Add source_size, target and ``repeats`` (how often the mix takes the document) to every row.

    ``docs`` has doc_id, source and size (words, not null).  Null is a source of
    its own.  Documents of size 0 are never taken.  The shuffle is a hash of id
    and size, so reruns agree; repeated rows are equal and may be taken unequally
    often.  Columns named like the results are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    count = docs.count()
    buckets = balanced_buckets(count)
    docs = docs.drop("source_size", "target", "repeats").withColumns({
        "__source": _source_key(), "__turn": F.xxhash64("doc_id", "size", F.lit(seed))})
    sizes = (docs.groupBy("__source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size")))
    targets = share_budget(cycling_weights(sizes), most_repeats).select("__source", "source_size", "target").checkpoint()
    bucket = F.floor((F.shiftright("__turn", 32).cast("double") / (1 << 32) + 0.5) * buckets)
    queued = running_total(docs, "__source", bucket, [F.col("__turn"), F.col("doc_id")], "size", "__sent")
    queued = queued.join(broadcast_if_small(targets), "__source")
    finish = F.when((F.col("target") > 0) & (F.col("size") > 0), F.array(*[
        (F.col("__sent") + F.col("source_size") * turn) / F.col("target") for turn in range(most_repeats)]))
    queued = queued.withColumn("__finish", finish)
    # The finish time at which the budget is spent, from one narrow row per document and pass.
    times = (queued.select("size", F.explode("__finish").alias("finish"))
             .withColumn("all", F.lit(0)))
    totals = running_total(times, "all", F.floor(F.col("finish") * buckets), [F.col("finish"), F.col("size")], "size", "total")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    last = totals.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    taken = F.size(F.filter("__finish", lambda time: time <= F.lit(last if last is not None else -1.0)))
    return (queued.withColumn("repeats", F.when(F.col("__finish").isNull(), 0).otherwise(taken))
            .drop("__source", "__turn", "__sent", "__finish"))
