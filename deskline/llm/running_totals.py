"""Running totals along an order, without handing one group or the whole table to one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, within ``group``.

    ``bucket`` is a whole number that never falls along ``order``.  Buckets are
    summed first; a row's total is what its group's earlier buckets hold plus
    what stands before it in its own.  ``group`` must not be null.
    """
    rows = rows.withColumn("__bucket", bucket)
    sums = rows.groupBy(group, "__bucket").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    here = Window.partitionBy(group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("__here", F.sum(value).over(here)).join(before, [group, "__bucket"])
            .withColumn(name, F.col("__before") + F.col("__here")).drop("__bucket", "__before", "__here"))


def balanced_buckets(count: int) -> int:
    """So many buckets that there are about as many as each has rows."""
    return max(1, math.isqrt(count))
