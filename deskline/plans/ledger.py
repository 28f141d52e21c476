"""Carbon-credit ledger reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskline.operators import carbon as ops
from deskline.sources.tables import read_table


def _credits(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "carbon_credits")


def carbon_ledger_list(spark: SparkSession, location: str) -> DataFrame:
    """The whole ledger, newest first, with positions."""
    return ops.carbon_ledger(_credits(spark, location))


CARBON_LEDGER_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC)::BIGINT AS position
FROM carbon_credits
"""


def carbon_totals_by_product(spark: SparkSession, location: str) -> DataFrame:
    return ops.carbon_totals_by_product(_credits(spark, location))


CREDITS_PER_PRODUCT_SQL = """
SELECT product, sum(credits_issued)::DECIMAL(20,2) AS total_credits, count(*)::BIGINT AS entry_count
FROM carbon_credits GROUP BY product
"""


def carbon_monthly_by_status(spark: SparkSession, location: str) -> DataFrame:
    return ops.carbon_monthly_by_status(_credits(spark, location))


CREDITS_PER_MONTH_PRODUCT_STATUS_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, product, status,
  count(*)::BIGINT AS entry_count, sum(credits_issued)::DECIMAL(20,2) AS total_credits
FROM carbon_credits WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""
