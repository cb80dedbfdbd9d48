"""Every job with a fully determined result equals its reference SQL.

The reference SQL runs on DuckDB over the same Parquet tables; results are
compared as multisets of rows (floats to 6 decimals).
"""

from __future__ import annotations

import os

import pytest
from compare import diff

from ledgerflow import jobs
from ledgerflow.operators import accounts, approx, cleanse, history, merchants, quality, reports, search
from ledgerflow.plans import landing, refresh, versions
from ledgerflow.plans import sql as sql_plan
from ledgerflow.sinks import export
from ledgerflow.sources import feed
from ledgerflow.streaming import outages
from ledgerflow.streaming import pages as streams

on = cleanse.over_cleansed

CASES = {
    "quarantine_unparsable_rows": (jobs.quarantine_unparsable_rows, cleanse.QUARANTINE_SQL),
    "search_transactions": (jobs.search_transactions, on(search.SEARCH_SQL)),
    "page_summary": (jobs.page_summary, on(search.PAGE_SUMMARY_SQL)),
    "recent_transactions": (jobs.recent_transactions, on(search.RECENT_TRANSACTIONS_SQL)),
    "paginate_transactions": (jobs.paginate_transactions, on(search.PAGINATE_FIRST_PAGE_SQL)),
    "statement_view": (jobs.statement_view, on(search.STATEMENT_VIEW_SQL)),
    "export_transactions_csv": (jobs.export_transactions_csv, on(export.EXPORT_TRANSACTIONS_CSV_SQL)),
    "export_transactions_json": (jobs.export_transactions_json, on(export.EXPORT_TRANSACTIONS_JSON_SQL)),
    "category_counts": (jobs.category_counts, on(reports.CATEGORY_COUNTS_SQL)),
    "spending_by_category": (jobs.spending_by_category, on(reports.SPENDING_BY_CATEGORY_SQL)),
    "distinct_categories": (jobs.distinct_categories, on(reports.DISTINCT_CATEGORIES_SQL)),
    "category_type_rollup": (jobs.category_type_rollup, on(reports.CATEGORY_TYPE_ROLLUP_SQL)),
    "category_spend_stats": (jobs.category_spend_stats, on(reports.CATEGORY_SPEND_STATS_SQL)),
    "category_type_pivot": (jobs.category_type_pivot, on(reports.CATEGORY_TYPE_PIVOT_SQL)),
    "amount_bands": (jobs.amount_bands, on(reports.AMOUNT_BANDS_SQL)),
    "operation_status_summary": (jobs.operation_status_summary, on(reports.OPERATION_STATUS_SUMMARY_SQL)),
    "currency_mix": (jobs.currency_mix, on(reports.CURRENCY_MIX_SQL)),
    "merchant_spend": (jobs.merchant_spend, on(reports.MERCHANT_SPEND_SQL)),
    "installment_plans": (jobs.installment_plans, on(reports.INSTALLMENT_PLANS_SQL)),
    "account_balances": (jobs.account_balances, on(reports.ACCOUNT_BALANCES_SQL)),
    "sign_type_mismatch": (jobs.sign_type_mismatch, on(reports.SIGN_TYPE_MISMATCH_SQL)),
    "weekly_inflow_outflow": (jobs.weekly_inflow_outflow, on(reports.WEEKLY_INFLOW_OUTFLOW_SQL)),
    "monthly_cashflow": (jobs.monthly_cashflow, on(reports.MONTHLY_CASHFLOW_SQL)),
    "gap_free_daily_spend": (jobs.gap_free_daily_spend, on(reports.GAP_FREE_DAILY_SPEND_SQL)),
    "running_net": (jobs.running_net, on(history.RUNNING_NET_SQL)),
    "trailing_seven_day_spend": (jobs.trailing_seven_day_spend, on(history.TRAILING_SEVEN_DAY_SPEND_SQL)),
    "days_between_transactions": (jobs.days_between_transactions, on(history.DAYS_BETWEEN_TRANSACTIONS_SQL)),
    "newest_per_account": (jobs.newest_per_account, on(history.NEWEST_PER_ACCOUNT_SQL)),
    "approx_top_merchants": (jobs.approx_top_merchants, on(approx.APPROX_TOP_MERCHANTS_SQL)),
    "query_with_own_functions": (jobs.query_with_own_functions, on(sql_plan.QUERY_WITH_OWN_FUNCTIONS_SQL)),
    "export_query_csv": (jobs.export_query_csv, on(sql_plan.EXPORT_QUERY_CSV_SQL)),
    "largest_debits_per_account": (jobs.largest_debits_per_account, on(history.LARGEST_DEBITS_PER_ACCOUNT_SQL)),
    "above_account_mean": (jobs.above_account_mean, on(history.ABOVE_ACCOUNT_MEAN_SQL)),
    "debits_near_credits": (jobs.debits_near_credits, on(history.DEBITS_NEAR_CREDITS_SQL)),
    "latest_credit_before_debit": (jobs.latest_credit_before_debit, on(history.LATEST_CREDIT_BEFORE_DEBIT_SQL)),
    "weekly_churn": (jobs.weekly_churn, on(history.WEEKLY_CHURN_SQL)),
    "transactions_with_account": (jobs.transactions_with_account, on(accounts.TRANSACTIONS_WITH_ACCOUNT_SQL)),
    "account_activity": (jobs.account_activity, on(accounts.ACCOUNT_ACTIVITY_SQL)),
    "dormant_accounts": (jobs.dormant_accounts, on(accounts.DORMANT_ACCOUNTS_SQL)),
    "daily_balance_history": (jobs.daily_balance_history, on(accounts.DAILY_BALANCE_HISTORY_SQL)),
    "account_spend_quartiles": (jobs.account_spend_quartiles, on(accounts.ACCOUNT_SPEND_QUARTILES_SQL)),
    "duplicate_ids_report": (jobs.duplicate_ids_report, quality.DUPLICATE_IDS_REPORT_SQL),
    "normalized_descriptions": (jobs.normalized_descriptions, on(quality.NORMALIZED_DESCRIPTIONS_SQL)),
    "stale_pending_transactions": (jobs.stale_pending_transactions, on(quality.STALE_PENDING_TRANSACTIONS_SQL)),
    "source_keys": (jobs.source_keys, feed.SOURCE_KEYS_SQL),
    "fetch_completeness": (jobs.fetch_completeness, feed.FETCH_COMPLETENESS_SQL),
    "response_errors": (jobs.response_errors, feed.RESPONSE_ERRORS_SQL),
    "record_field_profile": (jobs.record_field_profile, feed.RECORD_FIELD_PROFILE_SQL),
    "assemble_transaction_pages": (jobs.assemble_transaction_pages, feed.ASSEMBLE_TRANSACTION_PAGES_SQL),
    "failed_keys": (jobs.failed_keys, feed.FAILED_KEYS_SQL),
    "column_profile": (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    "category_text_variants": (jobs.category_text_variants, on(quality.CATEGORY_TEXT_VARIANTS_SQL)),
    "stream_category_totals": (jobs.stream_category_totals, streams.STREAM_CATEGORY_TOTALS_SQL),
    "stream_latest_transactions": (jobs.stream_latest_transactions, streams.STREAM_LATEST_TRANSACTIONS_SQL),
    "stream_first_seen": (jobs.stream_first_seen, streams.STREAM_FIRST_SEEN_SQL),
    "stream_feed_outages": (jobs.stream_feed_outages, outages.STREAM_FEED_OUTAGES_SQL),
    "upsert_fetched_transactions": (jobs.upsert_fetched_transactions, on(refresh.UPSERT_FETCHED_TRANSACTIONS_SQL)),
    "recurring_payments": (jobs.recurring_payments, on(merchants.RECURRING_PAYMENTS_SQL)),
    "transaction_history": (jobs.transaction_history, on(versions.TRANSACTION_HISTORY_SQL)),
    "land_accounts": (jobs.land_accounts, feed.LAND_ACCOUNTS_SQL),
    "dump_table_csv": (jobs.dump_table_csv, export.DUMP_TABLE_CSV_SQL),
    "refresh": (jobs.refresh, refresh.REFRESH_SQL),
    "land_raw_accounts": (jobs.land_raw_accounts, landing.LAND_RAW_ACCOUNTS_SQL),
    "land_raw_transactions": (jobs.land_raw_transactions, landing.LAND_RAW_TRANSACTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    assert diff(job(spark, tables), tables, sql) == []
