"""Money of any size keeps its digits, from the feed to sums and exports."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.columns import money_avg, money_sum, plain_number, snake_case
from ledgerflow.operators import approx, quality
from ledgerflow.plans import landing
from ledgerflow.sources import feed
from ledgerflow.streaming import pages as streams

# made up for the test: numbers as JSON numbers and as text
BODY = """{"total": 5, "results": [{"id": "a", "amount": 12345678.9}, {"id": "b", "amount": 0.0001},
 {"id": "c", "amount": 1e3}, {"id": "d", "amount": " 12.5 "}, {"id": "e", "amount": "1e3"}]}"""
READ = {"a": 12345678.9, "b": 0.0001, "c": 1000.0, "d": 12.5, "e": None}


@pytest.fixture()
def page(spark):
    return spark.sql("select 'r' run_started_at, 'x' account_id, 1 page, 1L request_id, 200 status, "
                     "timestamp '2024-01-01' requested_at").withColumn("body", F.lit(BODY))


def test_fetched_numbers_stay_numbers(spark, page):
    assert {r.id: r.amount for r in streams.page_records(page).collect()} == READ


def test_landed_money_is_text_without_exponent(spark, page):
    records = feed.assembled_records(page)
    path = landing.land_records(spark, records, "account_id", "amount", "numbers")
    landed = landing.read_landed(spark, path, "amount").select("r.id", "r.amount").collect()
    assert {r.id: r.amount for r in landed} == {
        "a": "12345678.9", "b": "0.0001", "c": "1000.0", "d": " 12.5 ", "e": "1e3"}


@pytest.mark.parametrize("value", [0.0, -0.0, -12.5, 100.0, 1e-12, 123.456789012345, 1e29, -1.5e-7, 9.87654321e20, 5e7])
def test_plain_text_reads_back_as_the_same_number(spark, value):
    text = spark.range(1).select(plain_number(F.lit(value))).first()[0]
    assert float(text) == value and "E" not in text


@pytest.mark.parametrize("values,total", [([1e-7, 1e-7], 2e-7), ([9.9e14] * 20_000, 1.98e19), ([1e23, 1.0], 1e23), ([], None)])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_of_any_size(spark, values, total, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(v,) for v in values], "a double")
        found = rows.agg(money_sum("a"), money_avg("a")).first()
        assert found[0] == total
        assert found[1] == (None if total is None else pytest.approx(total / len(values)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_names():
    assert [snake_case(x) for x in ("currencyCode", "providerID", "Id", "_ingested_at", "")] == [
        "currency_code", "provider_i_d", "id", "_ingested_at", ""]


def test_sample_does_not_depend_on_how_files_are_split(spark, scratch):
    spark.range(20_000).coalesce(1).write.option("parquet.block.size", 4096).parquet(scratch + "/rows")
    found, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("8k", "10m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(r.id for r in approx.sample_rows(spark.read.parquet(scratch + "/rows"), 0.05, 1).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and 800 < len(found[0]) < 1200


def test_profile_of_an_empty_table(spark):
    rows = quality.column_profile(spark.createDataFrame([], "a string, b long")).collect()
    assert [tuple(r) for r in rows] == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_one_odd_record_does_not_hide_the_others(spark, page):
    body = json.dumps({"results": [{"id": "a"}]}).replace("]}", ', {"id": "b", "id": "c"}]}')
    fields = feed.record_field_profile(page.withColumn("body", F.lit(body))).collect()
    assert [(r.field, r.records) for r in fields] == [("id", 1)]


def test_completeness_counts_an_empty_page_as_nothing(spark, page):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    both = page.union(page.withColumn("page", F.lit(2)).withColumn("body", F.lit('{"total": 5}')))
    row = feed.fetch_completeness(both).first()
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert (row.rows_fetched, row.outcome) == (5, "complete")
