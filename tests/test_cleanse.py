"""Cleansing: money and date text, renaming, row preservation."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_amount, parse_date, snake_case
from ledgerflow.operators.cleanse import (
    cleanse_accounts,
    cleanse_transactions,
    quarantine_reasons,
    snake_case_columns,
)

RAW_TX = (
    "accountId string, amount string, category string, date string, description string, "
    "id string, status string, type string, _ingested_at string"
)
STAMP = "2024-06-30T21:15:04.118422+00:00"


def test_amount_text(spark):
    rows = [(" 12.5 ",), ("-12.5",), ("1,5",), ("x",), ("n/a",), (None,), ("0",), (".5",), ("\t7\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(parse_amount("a")).collect()]
    assert got == [12.5, -12.5, None, None, None, None, 0.0, 0.5, 7.0]


def test_date_text_reads_the_written_day(spark):
    rows = [
        ("2024-03-01T23:30:00.000-03:00",), ("2024-03-01T23:30:00.000Z",), ("2024-03",),
        ("01/03/2024",), ("2024-02-30",), (None,), ("2024-02-29T01:00:00Z",),
    ]
    for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_date("d")).collect()]
        assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None,
                       dt.date(2024, 2, 29)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snake_case_names():
    assert snake_case("currencyCode") == "currency_code"
    assert snake_case("providerID") == "provider_i_d"
    assert snake_case("Name") == "name"
    assert snake_case("_ingested_at") == "_ingested_at"


def test_renaming_collision_names_both(spark):
    df = spark.createDataFrame([("a", "b")], "accountId string, account_id string")
    with pytest.raises(ValueError, match="accountId.*account_id"):
        snake_case_columns(df)


def test_nested_names_stay(spark):
    df = spark.createDataFrame([(("x",),)], "extraData struct<innerKey: string>")
    out = snake_case_columns(df)
    assert out.schema.simpleString() == "struct<extra_data:struct<innerKey:string>>"


def test_cleanse_transactions_keeps_rows_and_types(spark):
    rows = [
        ("a1", " 12.5 ", "Food", "2024-03-01T23:30:00.000-03:00", "x", "t1", "POSTED", "DEBIT", STAMP),
        ("a1", " 12.5 ", "Food", "2024-03-01T23:30:00.000-03:00", "x", "t1", "POSTED", "DEBIT", STAMP),
        ("a2", "1,5", None, "01/03/2024", None, None, None, None, STAMP),
    ]
    out = cleanse_transactions(spark.createDataFrame(rows, RAW_TX), processed_at=dt.datetime(2024, 2, 1))
    assert out.count() == 3
    assert out.columns[:3] == ["account_id", "amount", "category"]
    assert out.columns[-1] == "processed_at"
    first = out.first()
    assert first["amount"] == 12.5 and first["date"] == dt.date(2024, 3, 1)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_cleanse_accounts_balance_text_or_number(spark):
    text = spark.createDataFrame([(" 10.5 ", "acc"), ("n/a", "b")], "balance string, currencyCode string")
    assert [r.balance for r in cleanse_accounts(text).collect()] == [10.5, None]
    num = spark.createDataFrame([(10.5, "acc")], "balance double, currencyCode string")
    out = cleanse_accounts(num)
    assert out.columns[:2] == ["balance", "currency_code"] and out.columns[-1] == "processed_at"
    assert out.first().balance == 10.5


def test_quarantine_reasons(spark):
    rows = [
        ("a1", "n/a", None, "2024-02-30", None, None, None, None, STAMP),
        ("a1", "1.0", None, "2024-01-01", None, "t1", None, None, STAMP),
        ("a1", None, None, None, None, "t2", None, None, STAMP),
    ]
    got = sorted(r.reason for r in quarantine_reasons(spark.createDataFrame(rows, RAW_TX)).collect())
    assert got == ["amount", "date", "id"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ_", min_size=1, max_size=8), min_size=1, max_size=6, unique=True))
def test_renaming_is_idempotent(names):
    once = [snake_case(n) for n in names]
    assert [snake_case(n) for n in once] == once


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12),
                          st.floats(allow_nan=False, allow_infinity=False).map(str)), max_size=20))
def test_cleansing_keeps_row_count(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "amount string")
    assert cleanse_transactions(df).count() == len(amounts)
    assert cleanse_transactions(df).where(F.col("amount").isNotNull()).count() <= len(amounts)


def test_missing_core_columns_become_typed_nulls(spark):
    from ledgerflow.operators.reports import merchant_spend, spending_by_category

    df = spark.createDataFrame([("a1", "1.5", "2024-01-01", STAMP)], "accountId string, amount string, date string, "
                               "_ingested_at string")
    out = cleanse_transactions(df)
    assert out.schema["category"].dataType.simpleString() == "string"
    assert out.schema["merchant"].dataType.simpleString().startswith("struct<name:string")
    assert spending_by_category(out).collect()[0].total == 1.5
    assert merchant_spend(out).count() == 0
