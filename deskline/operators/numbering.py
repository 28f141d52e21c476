"""Reference numbers and surrogate ids for new rows.

The desk numbers references per two-digit year: the count of stored references
of that year plus the request's rank among that year's new requests.  Ranks
come from :func:`rank_within`, which never puts a whole year into one task.
Stored references are counted by the years that they name, at most 100, before
the counts meet the batch's years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.operators.ordering import rank_within

TICKET_REF_FORMAT = "%s-%s-%03d"   # PREFIX-YY-NNN, never cut: 1000 stays 1000
CREDIT_REF_FORMAT = "CC-%s-%03d"   # CC-YY-NNN


def _years(years) -> DataFrame:
    return years.select(F.col("yy")).where(F.col("yy").isNotNull()).distinct()


def stored_ticket_refs_per_year(tickets: DataFrame, years: DataFrame) -> DataFrame:
    """For each yy, the stored ticket references containing '-yy-' anywhere (any prefix)."""
    yy = _years(years)
    # Looking ahead also finds the second year of '-25-26-'.
    named = F.array_distinct(F.regexp_extract_all("ticket_ref", F.lit("-(?=([0-9]{2})-)"), 1))
    counts = tickets.select(F.explode(named).alias("yy")).groupBy("yy").agg(F.count(F.lit(1)).alias("ref_count"))
    return yy.join(counts, "yy", "left").select("yy", F.coalesce("ref_count", F.lit(0)).cast("bigint").alias("ref_count"))


def stored_credit_refs_per_year(credits: DataFrame, years: DataFrame) -> DataFrame:
    """For each yy, the stored credit references starting with 'CC-yy-'."""
    yy = _years(years)
    # A credit reference names one year at a fixed place, so this is an equi-join.
    ref_year = F.when(F.col("cc_ref").startswith("CC-") & (F.substring("cc_ref", 6, 1) == "-"),
                      F.substring("cc_ref", 4, 2))
    counts = (credits.select(ref_year.alias("yy")).where(F.col("yy").isNotNull())
              .groupBy("yy").agg(F.count(F.lit(1)).alias("ref_count")))
    return yy.join(counts, "yy", "left").select("yy", F.coalesce("ref_count", F.lit(0)).cast("bigint").alias("ref_count"))


def ref_year_counts(tickets: DataFrame, credits: DataFrame, years: DataFrame) -> DataFrame:
    """Stored ticket and credit references per two-digit year (0 for unseen years)."""
    t = stored_ticket_refs_per_year(tickets, years).select(F.lit("ticket").alias("kind"), "yy", "ref_count")
    c = stored_credit_refs_per_year(credits, years).select(F.lit("credit").alias("kind"), "yy", "ref_count")
    return t.unionByName(c)


def number_per_year(rows: DataFrame, stored_counts: DataFrame, name: str = "number") -> DataFrame:
    """Number rows (with columns seq and yy) as stored count of their year plus rank by seq."""
    ranked = rank_within(rows, ["yy"], "seq", "_rank")
    return (ranked.join(stored_counts, "yy", "left")
            .withColumn(name, (F.coalesce(F.col("ref_count"), F.lit(0)) + F.col("_rank")).cast("bigint"))
            .drop("_rank", "ref_count"))


def ticket_ref(prefix: Column, yy: Column, number: Column) -> Column:
    return F.format_string(TICKET_REF_FORMAT, prefix, yy, number)


def credit_ref(yy: Column, number: Column) -> Column:
    return F.format_string(CREDIT_REF_FORMAT, yy, number)


def max_id(table: DataFrame, column: str = "id") -> DataFrame:
    """One-row table with the largest id (0 for an empty table)."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_base"))


def assign_ids(rows: DataFrame, base: DataFrame, name: str = "id") -> DataFrame:
    """Give rows ids above ``base`` (a one-row ``_base`` table) rising with seq, without gaps."""
    ranked = rank_within(rows.withColumn("_all", F.lit(0)), ["_all"], "seq", "_rank").drop("_all")
    return (ranked.crossJoin(F.broadcast(base))
            .withColumn(name, (F.col("_base") + F.col("_rank")).cast("bigint"))
            .drop("_base", "_rank"))


def first_seq_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Lowest seq per key, by aggregation (partial per partition, so a hot key is cheap)."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias("_first_seq"))


def reference_audit(tickets: DataFrame, credits: DataFrame) -> DataFrame:
    """Per kind and year: stored references, highest number and unused numbers below it.

    Malformed references are counted in a row with yy NULL.
    """
    t = tickets.select(F.lit("ticket").alias("kind"), F.col("ticket_ref").alias("ref"),
                       F.regexp_extract("ticket_ref", r"^[A-Z]{3}-([0-9]{2})-([0-9]+)$", 1).alias("yy"),
                       F.regexp_extract("ticket_ref", r"^[A-Z]{3}-([0-9]{2})-([0-9]+)$", 2).alias("num"))
    c = credits.select(F.lit("credit").alias("kind"), F.col("cc_ref").alias("ref"),
                       F.regexp_extract("cc_ref", r"^CC-([0-9]{2})-([0-9]+)$", 1).alias("yy"),
                       F.regexp_extract("cc_ref", r"^CC-([0-9]{2})-([0-9]+)$", 2).alias("num"))
    refs = t.unionByName(c).withColumn("yy", F.when(F.col("yy") != "", F.col("yy")))
    refs = refs.withColumn("n", F.when(F.col("yy").isNotNull(), F.expr("try_cast(num AS DECIMAL(38,0))")))
    audit = refs.groupBy("kind", "yy").agg(
        F.count(F.lit(1)).alias("ref_count"),
        F.max("n").alias("_max"),
        F.count_distinct(F.when(F.col("n") >= 1, F.col("n"))).alias("_used"))
    return audit.select(
        "kind", "yy", "ref_count",
        F.when(F.col("yy").isNotNull(), F.col("_max").cast("bigint")).alias("max_number"),
        F.when(F.col("yy").isNotNull(), (F.col("_max") - F.col("_used")).cast("bigint")).alias("unused_numbers"))
