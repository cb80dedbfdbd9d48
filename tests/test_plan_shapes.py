"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from ledgerflow import jobs
from ledgerflow.operators.search import TransactionFilter, search_transactions
from ledgerflow.sources.tables import read_table


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_is_one_projection(spark, small):
    text = plan(jobs.transactions(spark, small))
    assert "Exchange" not in text and "Python" not in text


def test_scan_reads_only_needed_columns(spark, small):
    df = jobs.category_counts(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<category:string>" in text


def test_type_filter_reaches_the_scan(spark, small):
    df = search_transactions(jobs.transactions(spark, small), TransactionFilter(type="DEBIT"))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,DEBIT)]" in df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_account_limits_before_the_shuffle(spark, small):
    df = jobs.largest_debits_per_account(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reports_stay_in_the_jvm(spark, small):
    for name in ("spending_by_category", "running_net", "debits_near_credits", "weekly_churn",
                 "account_activity", "fetch_completeness", "record_field_profile"):
        assert "Python" not in plan(getattr(jobs, name)(spark, small)), name


def test_pushed_filter_on_written_cleansed_table(spark, small):
    store = jobs.warehouse(spark, small)
    jobs.cleanse_transactions(spark, small)
    df = search_transactions(store.read("cleansed_transactions"), TransactionFilter("2024-01-05", "2024-01-20"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-01-05)" in text
    assert read_table(spark, small, "raw_transactions").count() > 0


def test_page_assembly_reads_pages_once(spark, small):
    df = jobs.assemble_transaction_pages(spark, small)
    text = plan(df)
    assert "FileScan" not in text and "from_json" not in text
