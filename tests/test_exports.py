"""Exports read back to the rows that were written."""

from __future__ import annotations

import datetime as dt
import json
import os

from ledgerflow import jobs
from ledgerflow.sinks import export

ROWS = "description string, amount double, day date, note struct<name: string, cnpj: string>, number string"
AWKWARD = ["a,b", 'q"r', "line\nbreak", " p ", "cr\rhere", "", None, "Café"]


def awkward_df(spark):
    data = [(t, 12345678.9 if i == 0 else -0.5 * i, dt.date(2024, 1, i + 1), ("Loja X", None) if i % 2 else None,
             "00000042") for i, t in enumerate(AWKWARD)]
    return spark.createDataFrame(data, ROWS)


def test_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "csv")
    df = awkward_df(spark)
    export.write_csv(df, path)
    back = export.read_csv_text(spark, path, df.columns).collect()
    assert sorted((r.description is None, r.description or "") for r in back) == sorted(
        (t is None, t or "") for t in AWKWARD)
    assert sum(1 for r in back if r.description == "") == 1
    amounts = sorted(float(r.amount) for r in back)
    assert amounts == sorted([12345678.9] + [-0.5 * i for i in range(1, len(AWKWARD))])
    assert all("E" not in r.amount for r in back)
    assert {r.number for r in back} == {"00000042"}
    assert {r.note for r in back} == {None, '{"name":"Loja X"}'}
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert '"a,b"' in text and '"q""r"' in text and " p " in text


def test_csv_header_without_rows(spark, scratch):
    path = os.path.join(scratch, "empty")
    export.write_csv(awkward_df(spark).limit(0), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    lines = "".join(open(os.path.join(path, f)).read() for f in files).splitlines()
    assert lines[0] == "description,amount,day,note,number"


def test_json_keeps_null_keys(spark, scratch):
    path = os.path.join(scratch, "json")
    export.write_json_lines(awkward_df(spark).select("description", "amount", "day"), path)
    lines = [json.loads(line) for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    assert len(lines) == len(AWKWARD)
    assert all(set(x) == {"description", "amount", "day"} for x in lines)
    assert any(x["description"] is None for x in lines)
    assert {x["day"] for x in lines} >= {"2024-01-01"}


def test_workbooks_are_text_and_sharded(spark):
    df = awkward_df(spark).coalesce(1)
    books = export.workbooks(df, sheet_rows=3).collect()
    assert [b.rows for b in books] == [3, 3, 2]
    cells = [export.read_workbook_rows(b.content) for b in books]
    assert all(c[0] == df.columns for c in cells)
    body = [row for c in cells for row in c[1:]]
    assert {row[4] for row in body} == {"00000042"}
    assert sorted(row[0] for row in body) == sorted(t or "" for t in AWKWARD)


def test_export_rejects_unknown_format(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        export.export(awkward_df(spark), os.path.join(scratch, "x"), "pdf")


def test_listing_exports_read_back_to_the_listing(spark, small):
    listing = sorted(tuple(export.to_text_columns(jobs.search_transactions(spark, small)).collect()))
    csv_rows = sorted(tuple(r) for r in jobs.export_transactions_csv(spark, small).collect())
    assert csv_rows == [tuple(r) for r in listing]
    json_rows = jobs.export_transactions_json(spark, small).collect()
    assert len(json_rows) == len(listing)


def test_dump_turns_nested_values_into_json(spark, small):
    dumped = jobs.dump_table_csv(spark, small)
    merchants = [r.merchant for r in dumped.where("merchant IS NOT NULL").limit(5).collect()]
    assert merchants and all(json.loads(m)["name"] for m in merchants)
    assert dumped.count() == jobs.read_table(spark, small, "raw_transactions").count()


def test_union_batches_and_preview(spark):
    from ledgerflow.sources.tables import preview_table, union_batches

    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, 3.5)], "id int, amount double")
    out = union_batches([a, b, a])
    assert out.columns == ["id", "name", "amount"] and out.count() == 3
    schema, rows = preview_table(out, 2)
    assert schema == out.schema and rows.count() == 2


def test_save_workbooks_writes_files(spark, scratch):
    folder = os.path.join(scratch, "books")
    export.save_workbooks(export.workbooks(awkward_df(spark).coalesce(1), sheet_rows=5), folder)
    names = sorted(os.listdir(folder))
    assert names == ["part-00000-0000.xlsx", "part-00000-0001.xlsx"]
    rows = [export.read_workbook_rows(open(os.path.join(folder, n), "rb").read()) for n in names]
    assert [len(r) - 1 for r in rows] == [5, len(AWKWARD) - 5]
