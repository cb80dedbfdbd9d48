"""The history of transaction versions grows run by run."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.plans import versions

DAY = dt.date(2024, 7, 1)
COLUMNS = ("page int, position int, id string, account_id string, date date, amount double, description string, "
           "category string, type string, status string, extra int")


@pytest.fixture()
def fetched(spark):
    """Made-up transactions: ``(id, status, amount)`` on page 1 in the given order."""
    def make(*rows):
        return spark.createDataFrame(
            [(1, k, name, "acc", DAY, amount, None, "food", "DEBIT", status, 0) for k, (name, status, amount) in enumerate(rows)], COLUMNS)

    return make


def test_versions_begin_end_and_return(spark, fetched, scratch):
    path = scratch + "/history"
    assert versions.transaction_history(spark, path).count() == 0
    runs = {
        "r1": [("a", "PENDING", -1.0), ("b", "POSTED", None), (None, "POSTED", 1.0)],
        "r2": [("a", "PENDING", -1.0), ("a", "POSTED", -2.0)],  # the later position counts
        "r3": [("b", "POSTED", None), ("c", "POSTED", 5.0)],
        "r4": [("a", "PENDING", -1.0), ("b", "POSTED", 0.0)],
    }
    for run, rows in runs.items():
        versions.add_run(fetched(*rows), path, run)
    expected = [
        ("a", "r1", "r2", []), ("a", "r2", "r4", ["amount", "status"]), ("a", "r4", None, ["amount", "status"]),
        ("b", "r1", "r4", []), ("b", "r4", None, ["amount"]), ("c", "r3", None, [])]
    found = {(r.id, r.valid_from): r for r in versions.transaction_history(spark, path).collect()}
    assert sorted(found) == [row[:2] for row in expected]
    assert all((found[row[:2]].valid_to, found[row[:2]].changed) == row[2:] for row in expected)
    for run in ("r4", "r2"):  # again, in any order
        versions.add_run(fetched(*runs[run]), path, run)
    assert len(versions.transaction_history(spark, path).collect()) == len(expected)


def test_a_run_cut_off_halfway_is_finished(spark, fetched, scratch):
    path, rows = scratch + "/history", [(f"t{k}", "POSTED", float(k)) for k in range(20)]
    versions.add_run(fetched(*rows[:7]), path, "r1")
    versions.add_run(fetched(*rows), path, "r1")
    assert sorted(r.id for r in versions.transaction_history(spark, path).collect()) == sorted(row[0] for row in rows)
