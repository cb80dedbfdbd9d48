"""The forecast beats repeating the last month and never sees the month it is judged on."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow import jobs
from ledgerflow.operators import forecast

SCHEMA = "account_id string, date date, amount double"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_is_below_that_of_the_repeated_month(spark, data_root, folder):
    found = forecast.forecast_spend(jobs.transactions(spark, f"{data_root}/{folder}"))
    rows = found.rows.collect()
    judged = [r for r in rows if r.actual is not None]
    assert len(rows) == 2 * len(judged) and all(r.predicted >= 0 for r in rows)
    assert sum(abs(r.actual - r.predicted) for r in judged) == pytest.approx(found.error)
    assert found.error <= found.repeated_error


def test_held_out_month_and_accounts_without_history(spark):
    rows = [("a", dt.date(2023, month, 5), amount) for month, amount in ((10, -30.0), (11, -10.0), (11, 99.0), (12, -20.0))]
    rows += [("new", dt.date(2024, 1, 2), -5.0), ("quiet", dt.date(2023, 10, 1), 7.0), (None, dt.date(2023, 1, 1), -1.0), ("a", None, -1.0)]
    tables = [spark.createDataFrame([*rows, ("a", dt.date(2024, 1, 31), amount)], SCHEMA) for amount in (-1.0, -500.0)]
    found = [{(r.account_id, r.month): (r.actual, r.predicted) for r in forecast.forecast_spend(table).rows.collect()} for table in tables]
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert set(found[0]) == {(name, month) for name in ("a", "quiet") for month in (january, february)}
    assert [rows["a", january][0] for rows in found] == [1.0, 500.0]
    assert found[0]["a", january][1] == found[1]["a", january][1] > 0
    assert found[0]["quiet", february] == (None, 0.0)
    assert forecast.forecast_spend(tables[0].limit(0)).rows.count() == 0
