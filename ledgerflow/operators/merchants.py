"""What the merchant names and descriptions of transactions tell: misspellings and payments that return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import nfc_fold
from ledgerflow.operators.quality import normalize_description


def misspelt_merchants(transactions: DataFrame) -> DataFrame:
    """Names that one added, removed or replaced character turns into a more common one.

    Names are folded as categories are.  Instead of comparing names with each
    other, each is spelled with every one of its characters left out.  Names
    with a character left out at the same place and the same rest differ in that
    character; a name that equals another one's rest lacks a character.  So each
    group needs only its most common name, however many names share a spelling.
    """
    spelled = transactions.select(F.col("merchant.name").alias("text"), F.col("merchant.cnpj").alias("cnpj")).where("text is not null")
    counted = spelled.groupBy("text", "cnpj").agg(F.count("*").alias("uses"))
    folded = counted.select("text").distinct().select("text", nfc_fold("text").alias("name")).where("name <> ''")
    by_cnpj = counted.join(folded, "text").groupBy("name", "cnpj").agg(F.sum("uses").alias("uses"))
    names = by_cnpj.groupBy("name").agg(F.sum("uses").alias("uses"))

    places = F.sequence(F.lit(1), F.length("name"))
    without = lambda place: F.concat(F.substring("name", F.lit(1), place - 1), F.substring("name", place + 1, F.length("name")))
    shorter = names.select("name", "uses", F.explode(F.transform(places, lambda place: F.struct(
        place.alias("place"), without(place).alias("rest")))).alias("spelling")).select("name", "uses", "spelling.*")
    # The most common name comes first, then the least by code point.
    best = lambda name="name", uses="uses": F.min(F.struct((-F.col(uses)).alias("rank"), F.col(name).alias("likely_name")))

    replaced = shorter.join(shorter.groupBy("place", "rest").agg(best().alias("best")), ["place", "rest"]).select("name", "uses", "best")
    longer = names.join(shorter.groupBy(F.col("rest").alias("name")).agg(best().alias("best")), "name").select("name", "uses", "best")
    lacking = shorter.join(names.select(F.col("name").alias("rest"), F.struct(
        (-F.col("uses")).alias("rank"), F.col("name").alias("likely_name")).alias("best")), "rest").select("name", "uses", "best")
    likely = (
        replaced.union(longer).union(lacking).where(-F.col("best.rank") > F.col("uses"))
        .groupBy("name", "uses").agg(F.min("best").alias("best"))
        .select("name", "uses", "best.likely_name", (-F.col("best.rank")).alias("likely_uses")))
    known = by_cnpj.where("cnpj is not null").select("name", "cnpj")
    shared = likely.join(known, "name").join(known.toDF("likely_name", "cnpj"), ["likely_name", "cnpj"]).select(
        "name", F.lit(True).alias("same")).distinct()
    return likely.join(shared, "name", "left").select(
        "name", "uses", "likely_name", "likely_uses", F.coalesce("same", F.lit(False)).alias("same_cnpj"))


def payee() -> Column:
    """Who a transaction went to: the merchant's name, or else the description without reference number."""
    norm = normalize_description(F.col("description"))
    return F.coalesce(F.col("merchant.name"), F.when(norm != "", norm))


def recurring_payments(transactions: DataFrame) -> DataFrame:
    """Runs of three or more payments to one payee that return weekly or monthly, and when the next is due.

    Works on one row per account, payee and day.  A payment can end one run and
    begin the next.
    """
    days = (
        transactions.where("type = 'DEBIT' and date is not null and account_id is not null").withColumn("payee", payee())
        .where("payee is not null").groupBy("account_id", "payee", "date").agg(F.max(F.abs("amount")).alias("amount")))
    in_order = Window.partitionBy("account_id", "payee").orderBy("date")
    gap = F.datediff("date", "before")
    gaps = (
        days.withColumn("before", F.lag("date").over(in_order))
        .withColumn("period", F.when(gap.between(6, 8), "weekly").when(gap.between(26, 35), "monthly"))
        .withColumn("begins", (~F.col("period").eqNullSafe(F.lag("period").over(in_order))).cast("int"))
        .withColumn("run", F.sum("begins").over(in_order)))
    runs = gaps.where("period is not null").groupBy("account_id", "payee", "period", "run").agg(
        (F.count("*") + 1).alias("payments"), F.min("before").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("amount", "date").alias("last_amount")).where("payments >= 3")
    next_due = F.when(F.col("period") == "weekly", F.date_add("last_date", 7)).otherwise(F.add_months("last_date", 1))
    return runs.select("account_id", "payee", "period", "payments", "first_date", "last_date", next_due.alias("next_due"), "last_amount")


# Reference SQL (DuckDB, after the cleansed common table expressions).
RECURRING_PAYMENTS_SQL = r"""
, paid AS (
  SELECT account_id, date, max(abs(amount)) AS amount, coalesce(merchant.name, nullif(upper(regexp_replace(regexp_replace(
    regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' [0-9]{6,}$', '')), '')) AS payee
  FROM transactions WHERE type = 'DEBIT' AND date IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT *, lag(date) OVER w AS before, CASE WHEN date - lag(date) OVER w BETWEEN 6 AND 8 THEN 'weekly'
    WHEN date - lag(date) OVER w BETWEEN 26 AND 35 THEN 'monthly' END AS period
  FROM paid WHERE payee IS NOT NULL WINDOW w AS (PARTITION BY account_id, payee ORDER BY date)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, payee ORDER BY date)
    - row_number() OVER (PARTITION BY account_id, payee, period ORDER BY date) AS run FROM gaps
)
SELECT account_id, payee, period, count(*) + 1 AS payments, min(before) AS first_date, max(date) AS last_date,
       CAST(CASE WHEN period = 'weekly' THEN max(date) + 7 ELSE max(date) + INTERVAL 1 MONTH END AS DATE) AS next_due,
       arg_max_null(amount, date) AS last_amount
FROM numbered WHERE period IS NOT NULL GROUP BY account_id, payee, period, run HAVING count(*) >= 2
"""
