"""Exports: CSV, JSON Lines and spreadsheet workbooks, written by Spark.

Every export is a distributed write of part files into a folder (no single
file assembled on the driver).  Values are turned into text with built-in
expressions first, so the writers only move bytes:

* numbers as plain decimal text (no exponent), dates as ``YYYY-MM-DD``,
  timestamps as ISO-8601 with offset, structs and arrays as compact JSON;
* CSV quotes any value holding a comma, quote, CR or LF and doubles inner
  quotes, keeps surrounding spaces, and leaves NULL as an empty field;
* JSON Lines keeps keys whose value is NULL;
* workbooks hold at most one sheet's worth of rows each and are built inside
  the tasks that hold the rows (one or more per partition), so no data is
  regrouped and no task holds more than one sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerflow.functions.columns import plain_number

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Rows per worksheet: the sheet limit of 1,048,576 minus the header row.
SHEET_DATA_ROWS = 1_048_575


def as_text(df: DataFrame, name: str) -> Column:
    """One column rendered as export text (NULL stays NULL)."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        out = F.to_json(c)
    elif isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        out = plain_number(c)
    elif isinstance(dtype, DateType):
        out = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        out = F.date_format(c, ISO_TIMESTAMP)
    else:
        out = c.cast("string")
    return out.alias(name)


def to_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text, names and order kept."""
    return df.select(*[as_text(df, c) for c in df.columns])


def nested_to_json(df: DataFrame) -> DataFrame:
    """Replace each top-level struct or array column by its JSON text."""
    return df.select(*[
        F.to_json(F.col(f"`{c}`")).alias(c) if isinstance(df.schema[c].dataType, (StructType, ArrayType, MapType))
        else F.col(f"`{c}`")
        for c in df.columns
    ])


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Write ``df`` as CSV part files (header in each, even with no rows).

    With ``skip_empty`` an empty result writes nothing; returns whether a
    folder was written.
    """
    if skip_empty and df.isEmpty():
        return False
    to_text_columns(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


# Marks a quoted empty field while reading, so empty text and NULL (an
# unquoted empty field) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back, every column as text.

    ``""`` reads back as empty text and an empty field as NULL.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return raw.select(*[
        F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns
    ])


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, NULL values kept as ``null``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, ISO_TIMESTAMP)
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``df`` in one of the export formats: csv, json or xlsx."""
    fmt = fmt.lower()
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "json":
        write_json_lines(df, path)
    elif fmt == "xlsx":
        workbooks(df).write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}; use csv, json or xlsx")


# -- workbooks ----------------------------------------------------------------

WORKBOOK_SCHEMA = StructType([
    StructField("workbook", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("content", BinaryType(), False),
])


def workbooks(df: DataFrame, sheet_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Workbooks of text cells: ``(workbook, rows, content)``.

    Each task turns its own rows into one workbook per ``sheet_rows`` rows
    (header row first; NULL becomes an empty cell).  Rows stream straight
    into the compressed sheet, so a task holds one compressed workbook at a
    time.  The ``content`` column holds the .xlsx bytes; write it out with
    :func:`save_workbooks` or keep it as a table.
    """
    header = list(df.columns)
    text = to_text_columns(df).select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header])
    limit = int(sheet_rows)

    def build(batches):
        import io
        import re
        import zipfile

        from pyspark import TaskContext

        invalid = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
        ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
        rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        pkg_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        ct_ns = "http://schemas.openxmlformats.org/package/2006/content-types"
        ooxml = "application/vnd.openxmlformats-officedocument.spreadsheetml"

        def cell(v: str) -> str:
            v = invalid.sub("", v).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            v = v.replace("\r", "&#13;")
            return f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

        def row(values) -> str:
            return "<row>" + "".join(cell(v) for v in values) + "</row>"

        class Book:
            """One workbook being written: rows stream into the compressed sheet."""

            def __init__(self):
                self.buf = io.BytesIO()
                self.zip = zipfile.ZipFile(self.buf, "w", zipfile.ZIP_DEFLATED)
                self.zip.writestr("[Content_Types].xml", (
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Types xmlns="{ct_ns}">'
                    f'<Default Extension="rels" '
                    f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                    f'<Default Extension="xml" ContentType="application/xml"/>'
                    f'<Override PartName="/xl/workbook.xml" ContentType="{ooxml}.sheet.main+xml"/>'
                    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{ooxml}.worksheet+xml"/></Types>'
                ))
                self.zip.writestr("_rels/.rels", (
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{pkg_ns}">'
                    f'<Relationship Id="rId1" Type="{rel_ns}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
                ))
                self.zip.writestr("xl/workbook.xml", (
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{ns}" '
                    f'xmlns:r="{rel_ns}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
                ))
                self.zip.writestr("xl/_rels/workbook.xml.rels", (
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{pkg_ns}">'
                    f'<Relationship Id="rId1" Type="{rel_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'</Relationships>'
                ))
                self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
                self.sheet.write((
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{ns}"><sheetData>'
                    + row(header)
                ).encode("utf-8"))
                self.rows = 0

            def add(self, values) -> None:
                self.sheet.write(row(values).encode("utf-8"))
                self.rows += 1

            def close(self) -> bytes:
                self.sheet.write(b"</sheetData></worksheet>")
                self.sheet.close()
                self.zip.close()
                return self.buf.getvalue()

        import pandas as pd

        part = TaskContext.get().partitionId()
        shard = 0
        book = None

        def finish(done: Book):
            return pd.DataFrame({
                "workbook": [f"part-{part:05d}-{shard:04d}"],
                "rows": [done.rows],
                "content": [done.close()],
            })

        for batch in batches:
            for values in batch[header].itertuples(index=False, name=None):
                if book is None:
                    book = Book()
                book.add(values)
                if book.rows >= limit:
                    yield finish(book)
                    book = None
                    shard += 1
        if book is not None:
            yield finish(book)

    return text.mapInPandas(build, WORKBOOK_SCHEMA)


def read_workbook_rows(content: bytes) -> list[list[str]]:
    """Cells of the first sheet of a workbook made by :func:`workbooks`."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    return [
        ["".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t")) for c in r.findall("m:c", ns)]
        for r in root.iter(f"{{{ns['m']}}}row")
    ]


def save_workbooks(books: DataFrame, folder: str) -> None:
    """Write each workbook as ``<folder>/<workbook>.xlsx`` from the executors.

    ``folder`` must be a path every executor can write (a shared mount).
    Each file is written under a temporary name and renamed, so a retried
    task never leaves a half-written workbook.
    """
    def write(rows):
        import os
        import uuid

        os.makedirs(folder, exist_ok=True)
        for r in rows:
            final = os.path.join(folder, f"{r['workbook']}.xlsx")
            tmp = f"{final}.{uuid.uuid4().hex}.tmp"
            with open(tmp, "wb") as fh:
                fh.write(r["content"])
            os.replace(tmp, final)

    books.foreachPartition(write)


# Reference SQL (DuckDB, after the cleansed common table expressions): the
# filtered listing as the exported files read back.
_LISTING_FILTER_SQL = """
FROM transactions
WHERE date >= DATE '2024-01-05' AND date <= DATE '2024-01-20'
  AND lower(category) LIKE '%food%' AND type = 'DEBIT'
"""

EXPORT_TRANSACTIONS_CSV_SQL = r"""
SELECT strftime(date, '%Y-%m-%d') AS date, description,
       regexp_replace(regexp_replace(CAST(CAST(amount AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', '')
         AS amount,
       category, type, currency_code, account_id, status, operation_type
""" + _LISTING_FILTER_SQL

EXPORT_TRANSACTIONS_JSON_SQL = r"""
SELECT strftime(date, '%Y-%m-%d') AS date, description, amount, category, type, currency_code, account_id,
       status, operation_type
""" + _LISTING_FILTER_SQL


def _plain_number_sql(expr: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST(CAST({expr} AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), "
            f"'\\.$', '')")


def _struct_json_sql(column: str, fields: list[tuple[str, str]]) -> str:
    """Compact JSON of a struct column with NULL fields left out (DuckDB)."""
    parts = []
    for name, kind in fields:
        value = f"{column}.{name}"
        text = f"to_json({value})" if kind == "text" else f"CAST({value} AS VARCHAR)"
        parts.append(f"CASE WHEN {value} IS NOT NULL THEN '\"{name}\":' || {text} END")
    items = ", ".join(parts)
    return (f"CASE WHEN {column} IS NOT NULL THEN "
            f"'{{' || array_to_string(list_filter([{items}], lambda e: e IS NOT NULL), ',') || '}}' END")


DUMP_TABLE_CSV_SQL = f"""
SELECT accountId, amount, {_plain_number_sql('amountInAccountCurrency')} AS amountInAccountCurrency,
       {_plain_number_sql('balance')} AS balance, category, categoryId,
       {_struct_json_sql('creditCardMetadata', [('installmentNumber', 'number'), ('totalInstallments', 'number'),
                                                 ('totalAmount', 'number'), ('purchaseDate', 'text'),
                                                 ('billId', 'text')])} AS creditCardMetadata,
       currencyCode, date, description, descriptionRaw, id,
       {_struct_json_sql('merchant', [('name', 'text'), ('businessName', 'text'), ('cnpj', 'text'),
                                      ('category', 'text')])} AS merchant,
       operationType,
       {_struct_json_sql('paymentData', [('paymentMethod', 'text'), ('referenceNumber', 'text'),
                                         ('reason', 'text')])} AS paymentData,
       providerCode, status, type, _ingested_at
FROM raw_transactions
"""
