"""Cleansing: raw feed tables -> typed, snake-cased tables.

Both cleanses are a single projection over the raw scan (no shuffle), so
they stream at scan speed and keep every row, repeats included.  Money text
and date text are read with built-in expressions that never raise, whatever
the session's ANSI setting; dates are read from the text as written, never
through a timestamp, so no time zone can move a transaction to another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerflow.functions.columns import parse_amount, parse_date, snake_case


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column to snake case; nested names stay.

    Two names that collide after renaming are an error naming both.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        new = snake_case(name)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both rename to {new!r}")
        seen[new] = name
    return df.toDF(*[snake_case(c) for c in df.columns])


# Columns every later job relies on, with their cleansed types.  A feed run
# whose records never carried one of them still cleanses to a table that has
# it (all NULL), so reports keep working when fields come and go.
CORE_TRANSACTION_COLUMNS = {
    "account_id": "string", "amount": "double", "category": "string", "currency_code": "string",
    "date": "date", "description": "string", "id": "string", "operation_type": "string",
    "status": "string", "type": "string",
    "merchant": "struct<name:string,businessName:string,cnpj:string,category:string>",
    "credit_card_metadata": (
        "struct<installmentNumber:bigint,totalInstallments:bigint,totalAmount:double,purchaseDate:string,"
        "billId:string>"
    ),
    "_ingested_at": "string",
}
CORE_ACCOUNT_COLUMNS = {
    "balance": "double", "currency_code": "string", "id": "string", "name": "string", "number": "string",
    "owner": "string", "subtype": "string", "type": "string", "_ingested_at": "string",
}


def with_core_columns(df: DataFrame, core: dict[str, str]) -> DataFrame:
    """Append any missing core column as a typed NULL; others pass through."""
    missing = [F.lit(None).cast(t).alias(c) for c, t in core.items() if c not in df.columns]
    return df.select("*", *missing) if missing else df


def _money(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return F.col(name).cast("double")
    return parse_amount(name)


def _processed_at(processed_at) -> Column:
    if processed_at is None:
        return F.current_timestamp()
    return F.lit(processed_at).cast("timestamp")


def cleanse_accounts(raw_accounts: DataFrame, processed_at=None) -> DataFrame:
    """Raw accounts -> cleansed accounts.

    ``balance`` becomes a double (numbers as they are, text trimmed and read
    as a decimal number with a point, else NULL); all other values pass
    unchanged; names are snake-cased; ``processed_at`` is one timestamp for
    the whole run (the query's start unless given).
    """
    typed = raw_accounts.select(*[
        _money(raw_accounts, c).alias(c) if c == "balance" else F.col(f"`{c}`")
        for c in raw_accounts.columns
    ])
    renamed = with_core_columns(snake_case_columns(typed), CORE_ACCOUNT_COLUMNS)
    return renamed.withColumn("processed_at", _processed_at(processed_at))


def cleanse_transactions(raw_transactions: DataFrame, processed_at=None) -> DataFrame:
    """Raw transactions -> cleansed transactions.

    ``amount`` and ``amountInAccountCurrency`` become doubles read from their
    text, ``date`` the calendar date the text begins with; names are
    snake-cased and ``processed_at`` appended.  One output row per input row.
    """
    def typed(c: str) -> Column:
        if c in ("amount", "amountInAccountCurrency", "balance"):
            return _money(raw_transactions, c).alias(c)
        if c == "date":
            dtype = raw_transactions.schema[c].dataType.simpleString()
            return (F.col(c) if dtype == "date" else parse_date(c)).alias(c)
        return F.col(f"`{c}`")

    out = raw_transactions.select(*[typed(c) for c in raw_transactions.columns])
    renamed = with_core_columns(snake_case_columns(out), CORE_TRANSACTION_COLUMNS)
    return renamed.withColumn("processed_at", _processed_at(processed_at))


def quarantine_reasons(raw_transactions: DataFrame) -> DataFrame:
    """Raw transaction rows that cannot be read, one row per (row, reason).

    Reasons: ``id`` (missing id), ``amount`` (text present but unreadable),
    ``date`` (text present but unreadable).  One pass over the table: the
    reasons of a row are built as an array and exploded.
    """
    amount = F.col("amount")
    date = F.col("date")
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("id")),
        F.when(amount.isNotNull() & _money(raw_transactions, "amount").isNull(), F.lit("amount")),
        F.when(date.isNotNull() & parse_date(date).isNull(), F.lit("date")),
    )
    return (
        raw_transactions.select(
            F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
            "id",
            "accountId",
            amount.cast("string").alias("amount"),
            date.cast("string").alias("date"),
        )
    )


# DuckDB text of the cleansed transactions, used as the common table
# expression of the reference SQL of every report over transactions.
TRANSACTIONS_CTE_SQL = r"""
transactions AS (
  SELECT
    accountId AS account_id,
    CASE WHEN regexp_matches(regexp_replace(CAST(amount AS VARCHAR), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(CAST(amount AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount,
    amountInAccountCurrency AS amount_in_account_currency,
    balance,
    category,
    categoryId AS category_id,
    creditCardMetadata AS credit_card_metadata,
    currencyCode AS currency_code,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE)
         WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(date || '-01' AS DATE) END AS date,
    description,
    descriptionRaw AS description_raw,
    id,
    merchant,
    operationType AS operation_type,
    paymentData AS payment_data,
    providerCode AS provider_code,
    status,
    type,
    _ingested_at
  FROM raw_transactions
)"""

ACCOUNTS_CTE_SQL = r"""
accounts AS (
  SELECT
    bankData AS bank_data,
    CASE WHEN regexp_matches(regexp_replace(CAST(balance AS VARCHAR), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(CAST(balance AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS balance,
    creditData AS credit_data,
    currencyCode AS currency_code,
    id,
    itemId AS item_id,
    marketingName AS marketing_name,
    name,
    number,
    owner,
    subtype,
    taxNumber AS tax_number,
    type,
    _ingested_at
  FROM raw_accounts
)"""

QUARANTINE_SQL = r"""
WITH base AS (
  SELECT id, accountId, CAST(amount AS VARCHAR) AS amount, date,
    CASE WHEN regexp_matches(regexp_replace(CAST(amount AS VARCHAR), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 1 END AS amount_ok,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE)
         WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(date || '-01' AS DATE) END AS d
  FROM raw_transactions
)
SELECT 'id' AS reason, id, accountId, amount, date FROM base WHERE id IS NULL
UNION ALL
SELECT 'amount', id, accountId, amount, date FROM base WHERE amount IS NOT NULL AND amount_ok IS NULL
UNION ALL
SELECT 'date', id, accountId, amount, date FROM base WHERE date IS NOT NULL AND d IS NULL
"""


def over_cleansed(sql: str) -> str:
    """Prefix reference SQL with the cleansed ``transactions`` and ``accounts``.

    ``sql`` is either a query, or further common table expressions starting
    with a comma and then the query.
    """
    return "WITH " + TRANSACTIONS_CTE_SQL.strip() + ",\n" + ACCOUNTS_CTE_SQL.strip() + "\n" + sql.strip()
