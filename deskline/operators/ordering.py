"""Global positions and gap-free ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves a whole table into one task.
Instead, rows are range-partitioned on the sort key (Spark samples the key so
that ranges hold similar row counts even when values are skewed), sorted inside
each range, and numbered in order.  Each range's row count is then summed into
an offset; that table has one row per partition, a size fixed by the partition
count, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based position column following ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is repeatable when a task is retried.
    """
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    # The numbered ranges are checkpointed so that the offsets below are
    # counted on exactly the rows that were numbered: recomputing the range
    # exchange could sample different range bounds.
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
              .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_row") + 1).cast("bigint"))
            .drop("_mid", "_part", "_row", "_offset"))


def rank_within(df: DataFrame, group: list[str], order_col: str, name: str = "rank",
                bucket_width: int = 1 << 20) -> DataFrame:
    """Add a gap-free 1-based rank of ``order_col`` (unique, integral) inside each group.

    A window partitioned only by the group would put a whole group - a year of
    requests, say - into one task.  Rows are bucketed by ``order_col //
    bucket_width`` inside their group instead; buckets are counted, the counts
    are summed into offsets on that small table, and a row's rank is its
    bucket's offset plus its row number inside the bucket.  A bucket holds at
    most ``bucket_width`` rows, since ``order_col`` is unique.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    bucketed = df.withColumn("_bucket", b)
    counts = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_row = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    ranked = bucketed.withColumn("_rn", F.row_number().over(w_row)).alias("_r")
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group], "_bucket", "_offset") \
        .withColumnRenamed("_bucket", "_o_bucket")
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group] + [F.col("_bucket") == F.col("_o_bucket")]
    joined = ranked.join(offsets, cond, "left")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset", "_o_bucket", *[f"_o_{c}" for c in group]))
