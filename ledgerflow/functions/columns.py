"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression (JVM side, inside whole-stage
codegen) except :func:`nfc_fold`, which needs Unicode normalization that
Spark SQL lacks and is therefore an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that reads as a decimal number with a point, after trimming.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading / trailing white space (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"

DEFAULT_CURRENCY = "BRL"
# Display symbols for the currencies the feed carries; other codes show as is.
CURRENCY_SYMBOLS = {"BRL": "R$", "USD": "US$", "EUR": "€"}
NO_BREAK_SPACE = " "

# Decimal type for sums and averages of money: exact and order-independent, for totals
# below 10^26 and amounts with up to 12 decimals.
MONEY_DECIMAL = "decimal(38,12)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), EDGE_SPACE, "")


def parse_amount(c: str | Column) -> Column:
    """Money text -> double.

    Numbers pass through; text is trimmed and read as a decimal number with a
    point ('-12.5', ' 12.5 '); anything else ('n/a', '1,5') or NULL is NULL.
    Never raises, whatever the session's ANSI setting.
    """
    text = strip_space(col_of(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_money_value(c: str | Column, source_type) -> Column:
    """Like :func:`parse_amount`, but numeric columns are only cast."""
    from pyspark.sql.types import NumericType

    if isinstance(source_type, NumericType):
        return col_of(c).cast("double")
    return parse_amount(c)


def parse_date(c: str | Column) -> Column:
    """Date text -> date, reading only the calendar date the text begins with.

    'YYYY-MM-DD...' gives that day whatever time or offset follows, so no time
    zone is ever applied; 'YYYY-MM' gives the first of the month; other forms
    and impossible days give NULL.
    """
    text = col_of(c).cast("string")
    return (
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10).try_cast("date"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(text, F.lit("-01")).try_cast("date"))
    )


def snake_case(name: str) -> str:
    """'currencyCode' -> 'currency_code'; 'providerID' -> 'provider_i_d'.

    Every ASCII capital after the first character gets an underscore in front.
    """
    spelled = name[:1]
    for letter in name[1:]:
        spelled += f"_{letter}" if letter in string.ascii_uppercase else letter
    return spelled.lower()


def plain_number(c: str | Column) -> Column:
    """A number's shortest text, written without exponent ('12345678.9', '0.0001', '12').

    Spark writes large and small doubles as '1.23456789E7'; here the point is
    moved instead, so no digit is lost whatever the size.
    """
    text = col_of(c).cast("string")
    sign = F.when(text.startswith("-") & text.rlike("^[^E]*[1-9]"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(text, r"^-?(\d+)", 1)
    rest = F.regexp_replace(F.regexp_extract(text, r"\.(\d+)", 1), "0+$", "")
    digits = F.concat(whole, rest)
    point = F.length(whole) + F.regexp_extract(text, r"E([+-]?\d+)$", 1).try_cast("int")
    moved = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    plain = F.when(rest == "", whole).otherwise(F.concat(whole, F.lit("."), rest))
    number = F.concat(sign, F.when(text.contains("E"), moved).otherwise(plain))
    return F.when(text.rlike(r"^-?\d"), number).otherwise(text)


def default_currency(c: str | Column) -> Column:
    """NULL or empty currency code reads as the default currency."""
    code = col_of(c)
    return F.when(code.isNull() | (code == ""), F.lit(DEFAULT_CURRENCY)).otherwise(code)


def money_sum(c: str | Column) -> Column:
    """Exact, order-independent sum of a double money column (NULL if none)."""
    return F.sum(col_of(c).cast(MONEY_DECIMAL)).cast("double")


def money_sum_where(cond: Column, c: str | Column) -> Column:
    """Sum of the amounts that satisfy ``cond``; 0 when there are none."""
    return F.coalesce(money_sum(F.when(cond, col_of(c))), F.lit(0.0))


def money_avg(c: str | Column) -> Column:
    """Mean of a double money column from the exact total (NULL if none).

    The total is divided as a decimal, so the mean of equal amounts is that
    amount.
    """
    a = col_of(c)
    return (F.sum(a.cast(MONEY_DECIMAL)) / F.when(F.count(a) > 0, F.count(a))).cast("double")


def week_start(c: str | Column) -> Column:
    """Monday of the date's Monday-to-Sunday week (pure date arithmetic)."""
    d = col_of(c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def direction(amount: str | Column) -> Column:
    """'outflow' for negative amounts, 'inflow' otherwise (zero included)."""
    a = col_of(amount)
    return F.when(a < 0, F.lit("outflow")).when(a >= 0, F.lit("inflow"))


def format_money(amount: str | Column, currency: str | Column) -> Column:
    """Brazilian money text: '-R$ 1.234,50' (with a no-break space).

    The absolute amount is rounded half away from zero to two places, then
    printed with '.' between thousands and ',' before the decimals.
    """
    a = col_of(amount)
    cur = col_of(currency)
    symbol = F.coalesce(
        *[F.when(cur == F.lit(code), F.lit(sym)) for code, sym in CURRENCY_SYMBOLS.items()], cur
    )
    rounded = F.round(F.abs(a).cast(MONEY_DECIMAL), 2)
    digits = F.translate(F.format_number(rounded, 2), ",.", ".,")
    sign = F.when(a < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(a.isNotNull(), F.concat(sign, symbol, F.lit(NO_BREAK_SPACE), digits))


def nfc_fold(c: str | Column) -> Column:
    """Unicode NFC form, surrounding white space removed, lower-cased.

    Spark SQL has no Unicode normalization, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.  The
    function body is a closure so it ships to executors by value.
    """
    def fold(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                return None
            return unicodedata.normalize("NFC", v).strip().lower()

        return values.map(one)

    return F.pandas_udf(fold, StringType())(col_of(c))


def json_type(type_name: Column) -> Column:
    """Map a variant schema name to a JSON value type name."""
    t = F.upper(type_name)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
