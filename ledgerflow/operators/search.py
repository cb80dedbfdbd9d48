"""Filtered transaction listing, paging and the statement view.

Filters are built as one boolean ``Column`` so Catalyst pushes the date
bounds into the Parquet scan (as typed literals) and folds away absent
filters.  User text never becomes SQL text: the category filter is a LIKE
pattern in a literal, so quotes cannot break or inject a query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import default_currency, direction, format_money

LISTING_COLUMNS = [
    "date", "description", "amount", "category", "type",
    "currency_code", "account_id", "status", "operation_type",
]
TRANSACTION_TYPES = ("CREDIT", "DEBIT")
PAGE_SIZE = 50


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def category_pattern(text: str) -> str:
    """LIKE pattern for a case-insensitive substring match.

    ``%`` and ``_`` in the text stay wildcards; backslashes (the LIKE escape)
    are doubled so they match themselves; everything else is literal.
    """
    return "%" + text.lower().replace("\\", "\\\\") + "%"


@dataclass(frozen=True)
class TransactionFilter:
    """Optional listing filters; ``None`` (or empty category) means absent."""

    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    category: str | None = None
    type: str | None = None

    def normalized_type(self) -> str | None:
        if self.type is None:
            return None
        t = str(self.type).upper()
        if t not in TRANSACTION_TYPES:
            raise ValueError(f"type must be one of {TRANSACTION_TYPES}, got {self.type!r}")
        return t

    def predicate(self) -> Column:
        cond = F.lit(True)
        date_from, date_to = _as_date(self.date_from), _as_date(self.date_to)
        if date_from is not None:
            cond = cond & (F.col("date") >= F.lit(date_from))
        if date_to is not None:
            cond = cond & (F.col("date") <= F.lit(date_to))
        if self.category:
            cond = cond & F.lower(F.col("category")).like(category_pattern(self.category))
        t = self.normalized_type()
        if t is not None:
            cond = cond & (F.col("type") == F.lit(t))
        return cond


def raw_date_prefilter(filters: TransactionFilter, column: str = "date") -> Column:
    """A coarse bound on the *raw* date text that Parquet can apply at the scan.

    It keeps every row whose parsed date can satisfy the bounds (a superset),
    so the exact filter after cleansing still decides.  Raw dates begin with
    'YYYY-MM-DD' or are 'YYYY-MM'; other forms parse to NULL and fail any
    bound.  A row can only reach ``date_from`` if its text is at least the
    bound's 'YYYY-MM', and only stay under ``date_to`` if its text sorts
    before the following day.
    """
    text = F.col(column)
    cond = F.lit(True)
    date_from, date_to = _as_date(filters.date_from), _as_date(filters.date_to)
    if date_from is not None:
        cond = cond & (text >= F.lit(date_from.isoformat()[:7]))
    if date_to is not None:
        cond = cond & (text < F.lit((date_to + dt.timedelta(days=1)).isoformat()))
    return cond


def filter_transactions(transactions: DataFrame, filters: TransactionFilter | None = None) -> DataFrame:
    filters = filters or TransactionFilter()
    filters.normalized_type()
    return transactions.where(filters.predicate())


def search_transactions(transactions: DataFrame, filters: TransactionFilter | None = None) -> DataFrame:
    """The nine listing columns of the matching rows, newest first (no limit)."""
    return (
        filter_transactions(transactions, filters)
        .select(*LISTING_COLUMNS)
        .orderBy(F.col("date").desc_nulls_last())
    )


def recent_transactions(transactions: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` rows: a top-k (sort next to the limit), not a full sort.

    Rows sharing the boundary date are taken in the listing's tie order, so
    reruns return the same rows.
    """
    return (
        transactions.orderBy(*_page_order())
        .limit(n)
        .select("date", "description", "amount", "category")
    )


def page_summary(transactions: DataFrame, filters: TransactionFilter | None = None,
                 size: int = PAGE_SIZE) -> DataFrame:
    """Row count and number of pages of ``size`` rows (rounded up)."""
    rows = F.count(F.lit(1))
    return filter_transactions(transactions, filters).agg(
        rows.alias("total_rows"),
        F.floor((rows + F.lit(size - 1)) / F.lit(size)).cast("bigint").alias("pages"),
    )


def _page_order() -> list[Column]:
    return [
        F.col("date").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        F.col("account_id").asc_nulls_last(),
    ]


def paginate_transactions(transactions: DataFrame, page: int = 0, size: int = PAGE_SIZE,
                          filters: TransactionFilter | None = None) -> DataFrame:
    """One page of the newest-first listing with its 1-based ``row_number``.

    Only the first ``(page + 1) * size`` rows are ever ordered (a bounded
    top-k); numbering happens on that bounded set.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    order = _page_order()
    top = (
        filter_transactions(transactions, filters)
        .select("id", *LISTING_COLUMNS)
        .orderBy(*order)
        .limit((page + 1) * size)
    )
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return (
        numbered.where(F.col("row_number") > page * size)
        .select("row_number", "id", *LISTING_COLUMNS)
        .orderBy("row_number")
    )


def statement_view(transactions: DataFrame) -> DataFrame:
    """Statement lines: Brazilian money text, default currency, flow class."""
    currency = default_currency("currency_code")
    return transactions.select(
        "date",
        "description",
        format_money("amount", currency).alias("amount_text"),
        currency.alias("currency"),
        direction("amount").alias("direction"),
        "category",
        "type",
        "status",
    )


# Reference SQL (DuckDB) for the listing with the filters
# 2024-01-05 .. 2024-01-20, category text 'food', type DEBIT.
SEARCH_SQL = """
SELECT date, description, amount, category, type, currency_code, account_id, status, operation_type
FROM transactions
WHERE date >= DATE '2024-01-05' AND date <= DATE '2024-01-20'
  AND lower(category) LIKE '%food%' AND type = 'DEBIT'
ORDER BY date DESC NULLS LAST
"""

PAGE_SUMMARY_SQL = """
SELECT count(*) AS total_rows, CAST(ceil(count(*) / 50.0) AS BIGINT) AS pages FROM transactions
"""

PAGINATE_FIRST_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, id ASC NULLS LAST, description ASC NULLS LAST,
                                     amount ASC NULLS LAST, account_id ASC NULLS LAST) AS BIGINT) AS row_number,
       id, date, description, amount, category, type, currency_code, account_id, status, operation_type
FROM transactions
ORDER BY row_number
LIMIT 50
"""

STATEMENT_VIEW_SQL = """
, s AS (
  SELECT *, CASE WHEN currency_code IS NULL OR currency_code = '' THEN 'BRL' ELSE currency_code END AS currency
  FROM transactions
)
SELECT date, description,
       CASE WHEN amount IS NOT NULL THEN
         (CASE WHEN amount < 0 THEN '-' ELSE '' END)
         || (CASE currency WHEN 'BRL' THEN 'R$' WHEN 'USD' THEN 'US$' WHEN 'EUR' THEN '€' ELSE currency END)
         || chr(160)
         || translate(format('{:,.2f}', CAST(round(CAST(abs(amount) AS DECIMAL(38,10)), 2) AS DOUBLE)), ',.', '.,')
       END AS amount_text,
       currency,
       CASE WHEN amount < 0 THEN 'outflow' WHEN amount >= 0 THEN 'inflow' END AS direction,
       category, type, status
FROM s
"""

RECENT_TRANSACTIONS_SQL = """
SELECT date, description, amount, category FROM transactions
ORDER BY date DESC NULLS LAST, id ASC NULLS LAST, description ASC NULLS LAST, amount ASC NULLS LAST,
         account_id ASC NULLS LAST
LIMIT 50
"""
