"""Tables stored as folders or named by a URL, and texts that plain conversions would change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskline.functions.text import like_pattern_to_regex
from deskline.operators.corpus import corpus_manifest
from deskline.operators.workflow import parse_amount
from deskline.plans import requests, streams
from deskline.sources.tables import read_table


def test_streams_read_a_log_stored_as_a_folder(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.001/api_requests.parquet")
    for name in ("api_requests", "api_requests.parquet"):
        folder = f"{scratch}/{name}-desk"
        log.repartition(3).write.parquet(f"{folder}/{name}")
        streamed = streams.stream_request_ingest(spark, folder, f"{scratch}/{name}-run")
        assert 0 < streamed.count() == requests.request_log_ingest(spark, folder).count()


def test_a_table_written_by_a_job_is_found_by_its_url(spark, data_root, scratch):
    agents = spark.read.parquet(f"{data_root}/sf0.001/agents.parquet")
    agents.write.parquet(f"{scratch}/agents")
    assert read_table(spark, f"file://{scratch}", "agents").count() == agents.count()


@pytest.mark.parametrize("text, amount, error", [
    ("1.00499999999999", "1.00", False), ("1.00499999999999e0", "1.00", False), ("1.005", "1.01", False),
    ("-1.005", "-1.01", False), ("99999999.9949999999999", "99999999.99", False), ("99999999.995", None, True),
    ("1e9", None, True), ("1e12", None, True), ("12", "12.00", False)])
def test_amounts_are_rounded_once(spark, text, amount, error):
    value, problem = parse_amount(F.lit(text))
    row = spark.range(1).select(value.cast("string").alias("value"), problem.alias("problem")).first()
    assert (row.value, row.problem is not None) == (amount, error)


def test_dotless_and_dotted_i_are_letters_of_their_own(spark):
    names = spark.createDataFrame([("Yıldız",), ("YILDIZ",), ("yildiz",), ("YİLDİZ",)], "name string")
    found = lambda pattern: {r.name for r in names.where(F.col("name").rlike(like_pattern_to_regex(pattern))).collect()}
    assert found("%yildiz%") == {"YILDIZ", "yildiz"} and found("yıldız") == {"Yıldız"} and found("YİLD%") == {"YİLDİZ"}


def test_paths_are_ordered_by_single_letters(spark):
    """A capital sigma at a word's end counts as an ordinary small sigma, not as the final form before it."""
    files = spark.createDataFrame([("ΑΣ.md",), ("αςb.md",), ("ασa.md",)], "path string").selectExpr(
        "path", "timestamp'2026-01-01' as modification_time", "3L as length", "binary('abc') as content")
    order = [r.path for r in corpus_manifest(files).orderBy(corpus_manifest(files).columns[-1]).collect()]
    assert order == ["αςb.md", "ΑΣ.md", "ασa.md"]
