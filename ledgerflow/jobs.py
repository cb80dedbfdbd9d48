"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the feed and raw tables as ``<name>.parquet``.  Reports
read the cleansed rows, which are a projection of the raw scan, so every job
plans from the raw files and Catalyst prunes the columns it does not need.
Jobs that must write (cleansed tables, exports, landing, refresh, streams)
write under the session's work root (see :mod:`ledgerflow.config`) and
return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import fresh_dir, warehouse_for
from ledgerflow.operators import accounts as account_ops
from ledgerflow.operators import approx, classify, cleanse, curate, forecast, history, merchants, quality, reach, reports, search, transfers
from ledgerflow.plans import balances, landing, layers, versions
from ledgerflow.plans import refresh as refresh_plan
from ledgerflow.plans import sql as sql_plan
from ledgerflow.sinks import export
from ledgerflow.sources import feed, fetch, retries
from ledgerflow.sources.tables import TableStore, literal_rows, read_table, register_views
from ledgerflow.streaming import pages as streams
from ledgerflow.streaming import outages, walks

log = logging.getLogger(__name__)

# Parameter values the jobs use when run by name.
SEARCH_FILTER = search.TransactionFilter("2024-01-05", "2024-01-20", "food", "debit")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed transactions, computed from the raw table (no write)."""
    return cleanse.cleanse_transactions(read_table(spark, tables_dir, "raw_transactions"))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed accounts, computed from the raw table (no write)."""
    return cleanse.cleanse_accounts(read_table(spark, tables_dir, "raw_accounts"))


def search_transactions(spark: SparkSession, tables_dir: str,
                        filters: search.TransactionFilter = SEARCH_FILTER) -> DataFrame:
    """Food debits from 5 to 20 January 2024, newest first; the date bounds also prune the raw scan."""
    raw = read_table(spark, tables_dir, "raw_transactions").where(search.raw_date_prefilter(filters))
    return search.search_transactions(cleanse.cleanse_transactions(raw), filters)


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest transactions (date, description, amount, category)."""
    return search.recent_transactions(transactions(spark, tables_dir), 50)


def page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and page count of the unfiltered listing, 50 rows per page."""
    return search.page_summary(transactions(spark, tables_dir))


def paginate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page of 50 rows of the newest-first listing, numbered."""
    return search.paginate_transactions(transactions(spark, tables_dir), page=0, size=50)


def statement_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines with Brazilian money text, default currency and flow direction."""
    return search.statement_view(transactions(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact category text, largest first."""
    return reports.category_counts(transactions(spark, tables_dir))


def spending_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed net amount per category, smallest first."""
    return reports.spending_by_category(transactions(spark, tables_dir))


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct category texts offered by the category filter."""
    return reports.distinct_categories(transactions(spark, tables_dir))


def category_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and totals per (type, category), per type and overall."""
    return reports.category_type_rollup(transactions(spark, tables_dir))


def category_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, standard deviation, minimum and maximum per category."""
    return reports.category_spend_stats(transactions(spark, tables_dir))


def category_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit and debit rows and totals per category."""
    return reports.category_type_pivot(transactions(spark, tables_dir))


def amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and totals per band of absolute amount and type."""
    return reports.amount_bands(transactions(spark, tables_dir))


def operation_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, accounts, total and oldest date per operation and status."""
    return reports.operation_status_summary(transactions(spark, tables_dir))


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, net, inflow and outflow per currency (missing codes as BRL)."""
    return reports.currency_mix(transactions(spark, tables_dir))


def merchant_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, accounts, total and consistent CNPJ per merchant name."""
    return reports.merchant_spend(transactions(spark, tables_dir))


def installment_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installment purchases and what is still to come, per card account."""
    return reports.installment_plans(transactions(spark, tables_dir))


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and total balance per type, subtype and currency."""
    return reports.account_balances(accounts(spark, tables_dir))


def sign_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose sign disagrees with CREDIT/DEBIT, per operation type."""
    return reports.sign_type_mismatch(transactions(spark, tables_dir))


def weekly_inflow_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow, outflow, net, rows and active accounts per Monday-based week."""
    return reports.weekly_inflow_outflow(transactions(spark, tables_dir))


def monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow, outflow, net and rows per account and calendar month."""
    return reports.monthly_cashflow(transactions(spark, tables_dir))


def gap_free_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, inflow and outflow over every day of the covered range."""
    return reports.gap_free_daily_spend(transactions(spark, tables_dir))


def running_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's running net amount, day by day."""
    return history.running_net(transactions(spark, tables_dir))


def trailing_seven_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and rows of the trailing seven days per account and active day."""
    return history.trailing_seven_day_spend(transactions(spark, tables_dir))


def days_between_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap in days to the account's previous active day."""
    return history.days_between_transactions(transactions(spark, tables_dir))


def newest_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest transaction of each account."""
    return history.newest_per_account(transactions(spark, tables_dir))


def largest_debits_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest debits of each account, ties sharing a rank."""
    return history.largest_debits_per_account(transactions(spark, tables_dir), k=3)


def above_account_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions above their account's mean amount."""
    return history.above_account_mean(transactions(spark, tables_dir))


def debits_near_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits of the same account within three days of each debit."""
    return history.debits_near_credits(transactions(spark, tables_dir), days=3)


def latest_credit_before_debit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account's latest credit on or before each debit, and the days since."""
    return history.latest_credit_before_debit(transactions(spark, tables_dir))


def weekly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts active in a week and not in the next one."""
    return history.weekly_churn(transactions(spark, tables_dir))


def transactions_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with their account's name, type, subtype and owner."""
    return account_ops.transactions_with_account(transactions(spark, tables_dir), accounts(spark, tables_dir))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its transaction count, first and last date and net."""
    return account_ops.account_activity(transactions(spark, tables_dir), accounts(spark, tables_dir))


DORMANT_SINCE = "2024-04-01"


def dormant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with no transaction since 1 April 2024."""
    return account_ops.dormant_accounts(transactions(spark, tables_dir), accounts(spark, tables_dir), DORMANT_SINCE)


def daily_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance of each bank account on each day it moved."""
    return account_ops.daily_balance_history(transactions(spark, tables_dir), accounts(spark, tables_dir))


def account_spend_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in four equal-rank groups by total spend."""
    return account_ops.account_spend_quartiles(transactions(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw transaction column."""
    return quality.column_profile(read_table(spark, tables_dir, "raw_transactions"))


def duplicate_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids stored more than once, with versions and statuses."""
    return quality.duplicate_ids_report(read_table(spark, tables_dir, "raw_transactions"))


def category_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels written several ways (case, spaces, composition)."""
    return quality.category_text_variants(transactions(spark, tables_dir))


def normalized_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and variants per normalized statement description."""
    return quality.normalized_descriptions(transactions(spark, tables_dir))


def stale_pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions still pending more than a week after their date."""
    return quality.stale_pending_transactions(transactions(spark, tables_dir), days=7)


def approx_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct merchants per category."""
    return approx.approx_distinct_merchants(transactions(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 25th, 50th and 90th percentile of amounts per category."""
    return approx.approx_amount_quantiles(transactions(spark, tables_dir))


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 merchants with the most transactions."""
    return approx.approx_top_merchants(transactions(spark, tables_dir), k=20)


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the transactions."""
    chosen = approx.sample_rows(read_table(spark, tables_dir, "raw_transactions"), fraction=0.01, seed=42)
    return cleanse.cleanse_transactions(chosen).select("id", "account_id", "date", "amount", "category", "type")


def categorize_uncategorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories of uncategorized and held-out transactions."""
    return classify.categorize_uncategorized(transactions(spark, tables_dir)).predictions


def misspelt_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names that are probably misspellings of a more common one."""
    return merchants.misspelt_merchants(transactions(spark, tables_dir))


def forecast_account_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's expected spend in the latest month, which is held out, and in the next one."""
    found = forecast.forecast_spend(transactions(spark, tables_dir))
    log.info("forecast by the %s of %s months: total error %.2f, repeating the last month %.2f", *found.choice, found.error, found.repeated_error)
    return found.rows


def merchant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add new days to the stored summaries of merchants, and read each month's and year's number from them."""
    path = f"{warehouse_for(spark, tables_dir)}/merchant_summaries"
    reach.add_new_days(transactions(spark, tables_dir), path)
    return reach.merchants_by_month(reach.stored_summaries(spark, path))


def merchants_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of merchants that the same accounts use."""
    return reach.merchants_used_together(transactions(spark, tables_dir))


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that return weekly or monthly, and when each is next due."""
    return merchants.recurring_payments(transactions(spark, tables_dir))


def _feed(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "key_lists"),
        read_table(spark, tables_dir, "account_responses"),
        read_table(spark, tables_dir, "transaction_pages"),
    )


def source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct item ids to fetch in each run."""
    return feed.source_keys(read_table(spark, tables_dir, "key_lists"))


def fetch_feed_run(spark: SparkSession, tables_dir: str, transport: fetch.Transport, feed_dir: str | None = None,
                   run: str | None = None) -> DataFrame:
    """Fetch one run through ``transport`` and add it to the feed tables; one row per request made.

    ``feed_dir`` keeps the feed tables of all runs.  By default they lie beside
    the other tables written for ``tables_dir``.
    """
    fetched = fetch.fetch_run(
        read_table(spark, tables_dir, "key_lists"), transport, feed_dir or f"{warehouse_for(spark, tables_dir)}/feed", run)
    failed = {row["kind"]: row["count"] for row in fetched.failed.groupBy("kind").count().collect()}
    log.info("run %s fetched: %s items and %s accounts failed", fetched.run, failed.get("item", 0), failed.get("account", 0))
    return fetch.requests_made(fetched)


def land_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account objects returned for each run's items; failed items give none."""
    keys, responses, _ = _feed(spark, tables_dir)
    return feed.land_accounts(feed.source_keys(keys), responses)


def assemble_transaction_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids of each fully fetched account's pages, per run."""
    return feed.assemble_transaction_pages(read_table(spark, tables_dir, "transaction_pages"))


def fetch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows fetched against the declared total, per run and account."""
    return feed.fetch_completeness(read_table(spark, tables_dir, "transaction_pages"))


def failed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed items and accounts per run, with the first failing request."""
    keys, responses, pages = _feed(spark, tables_dir)
    return feed.failed_keys(feed.source_keys(keys), responses, pages)


def feed_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page request was tried, and whether its retries kept to the feed's limits."""
    return retries.retry_report(read_table(spark, tables_dir, "request_attempts"), read_table(spark, tables_dir, "transaction_pages"))


def account_balance_check(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Bank balances of a run against their closing balances, and against the last refresh plus what is new."""
    keys, responses, pages = _feed(spark, tables_dir)
    of_run = F.col("run_started_at") == (run or landing.latest_run(keys))
    return balances.balance_check(*(table.where(of_run) for table in (keys, responses, pages)),
                                  accounts(spark, tables_dir), read_table(spark, tables_dir, "raw_transactions"))


def response_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per endpoint, status and error code."""
    _, responses, pages = _feed(spark, tables_dir)
    return feed.response_errors(responses, pages)


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields, NULLs and JSON types the fetched records carry, per run."""
    return feed.record_field_profile(read_table(spark, tables_dir, "transaction_pages"))


def warehouse(spark: SparkSession, tables_dir: str) -> TableStore:
    """The versioned table store that holds what jobs write for ``tables_dir``."""
    return TableStore(spark, warehouse_for(spark, tables_dir))


def cleanse_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed accounts table and return it as written."""
    store = warehouse(spark, tables_dir)
    layers.write_cleansed_accounts(store, read_table(spark, tables_dir, "raw_accounts"))
    return store.read("cleansed_accounts")


def cleanse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed transactions table and return it as written."""
    store = warehouse(spark, tables_dir)
    layers.write_cleansed_transactions(store, read_table(spark, tables_dir, "raw_transactions"))
    return store.read("cleansed_transactions")


def quarantine_unparsable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table (counts per reason are logged) and return it."""
    store = warehouse(spark, tables_dir)
    layers.write_quarantine(spark, store, read_table(spark, tables_dir, "raw_transactions"))
    return store.read("quarantine")


def land_raw_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest run's raw accounts table and return it."""
    store = warehouse(spark, tables_dir)
    keys, responses, _ = _feed(spark, tables_dir)
    landing.land_raw_accounts(spark, store, keys, responses)
    return store.read("raw_accounts")


def land_raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest run's raw transactions table and return it."""
    store = warehouse(spark, tables_dir)
    keys, responses, pages = _feed(spark, tables_dir)
    landing.land_raw_transactions(spark, store, keys, responses, pages)
    return store.read("raw_transactions")


def refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the latest run; one report row per layer table."""
    keys, responses, pages = _feed(spark, tables_dir)
    return refresh_plan.refresh(spark, warehouse(spark, tables_dir), keys, responses, pages)


def query_published_tables(spark: SparkSession, tables_dir: str, text: str = sql_plan.SPENDING_BY_CATEGORY_EXAMPLE,
                           run: str | None = None) -> DataFrame:
    """Refresh, then answer a user's SQL in a new session from the published tables alone."""
    store = warehouse(spark, tables_dir)
    refresh_plan.refresh(spark, store, *_feed(spark, tables_dir), run=run)
    session = spark.newSession()
    refresh_plan.open_published(session, TableStore(session, store.base))
    return sql_plan.adhoc_sql(session, text)


def curate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated table (its counts are logged) and return it as written."""
    store = warehouse(spark, tables_dir)
    layers.write_curated(store, transactions(spark, tables_dir), accounts(spark, tables_dir))
    return store.read("curated_transactions")


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_transactions(transactions(spark, tables_dir), accounts(spark, tables_dir))


def match_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two sides of each transfer between the household's own accounts."""
    return transfers.match_transfers(_curated(spark, tables_dir))


def household_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income, spending and savings without transfers between own accounts."""
    curated = _curated(spark, tables_dir)
    return transfers.household_cashflow(curated, transfers.match_transfers(curated))


def money_trails(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The own accounts that money from account ``start`` can have reached."""
    return transfers.money_trails(match_transfers(spark, tables_dir), start)


def complete_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants of transactions that came without one, from others with the same description."""
    return curate.complete_merchants(transactions(spark, tables_dir))


def upsert_fetched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every run's fetched transactions into the merged table."""
    keys, responses, pages = _feed(spark, tables_dir)
    return refresh_plan.upsert_fetched_transactions(
        spark, warehouse(spark, tables_dir), keys, responses, pages, transactions(spark, tables_dir)
    )


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add every run to the history of transaction versions and return it."""
    keys, responses, pages = _feed(spark, tables_dir)
    path = f"{warehouse_for(spark, tables_dir)}/transaction_history"
    for run in sorted(row[0] for row in keys.select("run_started_at").distinct().collect()):
        of_run = F.col("run_started_at") == run
        fetched = refresh_plan.fetched_versions(keys.where(of_run), responses.where(of_run), pages.where(of_run))
        versions.add_run(fetched, path, run)
    return versions.transaction_history(spark, path)


# -- exports -------------------------------------------------------------------

LISTING_JSON_SCHEMA = (
    "date string, description string, amount double, category string, type string, "
    "currency_code string, account_id string, status string, operation_type string"
)


def export_transactions_csv(spark: SparkSession, tables_dir: str,
                            filters: search.TransactionFilter = SEARCH_FILTER) -> DataFrame:
    """Export the filtered listing as CSV and return the folder read back."""
    listing = search.search_transactions(transactions(spark, tables_dir), filters)
    path = fresh_dir(spark, "exports/transactions_csv")
    export.write_csv(listing, path)
    return export.read_csv_text(spark, path, listing.columns)


def export_transactions_json(spark: SparkSession, tables_dir: str,
                             filters: search.TransactionFilter = SEARCH_FILTER) -> DataFrame:
    """Export the filtered listing as JSON Lines and return it read back."""
    listing = search.search_transactions(transactions(spark, tables_dir), filters)
    path = fresh_dir(spark, "exports/transactions_json")
    export.write_json_lines(listing, path)
    return export.read_json_lines(spark, path, LISTING_JSON_SCHEMA)


def export_transactions_workbook(spark: SparkSession, tables_dir: str,
                                 filters: search.TransactionFilter = SEARCH_FILTER) -> DataFrame:
    """Export the filtered listing as workbooks; one row per workbook written."""
    listing = search.search_transactions(transactions(spark, tables_dir), filters)
    path = fresh_dir(spark, "exports/transactions_xlsx")
    export.export(listing, path, "xlsx")
    books = spark.read.parquet(path)
    return books.select("workbook", "rows", F.length("content").cast("bigint").alias("bytes"))


def export_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cleansed accounts as CSV and return the folder read back."""
    acc = accounts(spark, tables_dir)
    path = fresh_dir(spark, "exports/accounts_csv")
    export.write_csv(acc, path)
    return export.read_csv_text(spark, path, acc.columns)


ACCOUNT_JSON_SCHEMA = (
    "bank_data struct<closingBalance: double, transferNumber: string>, balance double, "
    "credit_data struct<availableCreditLimit: double, balanceCloseDate: string, balanceDueDate: string, "
    "brand: string, creditLimit: double, level: string, minimumPayment: double>, currency_code string, "
    "id string, item_id string, marketing_name string, name string, number string, owner string, "
    "subtype string, tax_number string, type string, _ingested_at string, processed_at string"
)


def export_accounts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cleansed accounts as JSON Lines (nested values kept) and read them back."""
    acc = accounts(spark, tables_dir)
    path = fresh_dir(spark, "exports/accounts_json")
    export.write_json_lines(acc, path)
    return export.read_json_lines(spark, path, ACCOUNT_JSON_SCHEMA)


def export_accounts_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cleansed accounts as text-only workbooks; one row per workbook."""
    path = fresh_dir(spark, "exports/accounts_xlsx")
    export.export(accounts(spark, tables_dir), path, "xlsx")
    books = spark.read.parquet(path)
    return books.select("workbook", "rows", F.length("content").cast("bigint").alias("bytes"))


def dump_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump the raw transactions table to CSV and return it read back."""
    table = read_table(spark, tables_dir, "raw_transactions")
    path = fresh_dir(spark, "exports/dump_csv")
    export.write_csv(export.nested_to_json(table), path)
    return export.read_csv_text(spark, path, table.columns)


def register_cleansed_views(spark: SparkSession, tables_dir: str) -> None:
    register_views(spark, transactions(spark, tables_dir), accounts(spark, tables_dir))


def adhoc_sql(spark: SparkSession, tables_dir: str, text: str = sql_plan.SPENDING_BY_CATEGORY_EXAMPLE) -> DataFrame:
    """A user's SQL over the views; by default the net spend of each category."""
    register_cleansed_views(spark, tables_dir)
    return sql_plan.adhoc_sql(spark, text)


def query_with_own_functions(spark: SparkSession, tables_dir: str, text: str = sql_plan.SAVINGS_BY_MONTH_EXAMPLE,
                             functions: tuple[sql_plan.SqlFunction, ...] = (sql_plan.SAVED_SHARE,)) -> DataFrame:
    """A user's SQL with functions of their own, which are gone after the query; by default monthly savings."""
    session = spark.newSession()
    register_cleansed_views(session, tables_dir)
    return sql_plan.query_with_functions(session, text, list(functions))


def export_query_csv(spark: SparkSession, tables_dir: str,
                     text: str = sql_plan.TRANSACTIONS_WITH_ACCOUNT_NAME_EXAMPLE) -> DataFrame:
    """A user's ad-hoc query exported as CSV, read back as text."""
    register_cleansed_views(spark, tables_dir)
    result = sql_plan.adhoc_sql(spark, text)
    path = fresh_dir(spark, "exports/query_csv")
    if not export.write_csv(result, path, skip_empty=True):
        return literal_rows(spark, [], ", ".join(f"`{c}` string" for c in result.columns))
    return export.read_csv_text(spark, path, result.columns)


# -- streams -------------------------------------------------------------------

def _page_stream(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str]:
    """The page requests as a stream, and the folder where job ``name`` goes on from where it last stopped."""
    stream = streams.table_stream(spark, tables_dir, "transaction_pages")
    return stream.rows, f"{warehouse_for(spark, tables_dir)}/streams/{name}{stream.version and '-'}{stream.version}"


def stream_latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the pages and keep the newest version of every transaction."""
    return streams.latest_transactions(spark, *_page_stream(spark, tables_dir, "latest"))


def stream_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the pages into per-(run, category) record counts and totals."""
    return streams.category_totals(spark, warehouse(spark, tables_dir), *_page_stream(spark, tables_dir, "totals"))


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the pages and keep when each transaction id was first fetched."""
    return streams.first_seen(spark, *_page_stream(spark, tables_dir, "first"))


def stream_account_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow each account's page walk as its requests arrive; how and when each one ended."""
    pages, folder = _page_stream(walks.stateful_session(spark), tables_dir, "walks")
    walks.follow_walks(pages, folder)
    return walks.account_walks(read_table(spark, tables_dir, "transaction_pages"), walks.ended_walks(spark, folder))


def stream_feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the requests of both endpoints for spells of failures."""
    sources = [streams.table_stream(spark, tables_dir, name) for name in ("account_responses", "transaction_pages")]
    folder = "-".join([f"{warehouse_for(spark, tables_dir)}/streams/outages", *(source.version for source in sources if source.version)])
    spells = outages.follow_outages(outages.requests(*(source.rows for source in sources)), warehouse(spark, tables_dir), folder)
    _, responses, pages = _feed(spark, tables_dir)
    return outages.describe_outages(spells, outages.requests(responses, pages))
