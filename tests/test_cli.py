"""The command-line entry point and the session sizing helper."""

from __future__ import annotations

import os

from ledgerflow.__main__ import job_names, main
from ledgerflow.session import PARTITION_BYTES, sized_conf


def test_job_list_covers_the_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"search_transactions", "refresh", "stream_first_seen"} <= set(listed)
    assert "transactions" not in listed and "warehouse" not in listed


def test_job_writes_its_result(spark, small, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["category_counts", small, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["category", "count"] and back.count() > 0


def test_sized_conf_follows_the_input():
    small_conf = sized_conf(10**9)
    assert small_conf["spark.sql.shuffle.partitions"] == "200"
    big = sized_conf(100 * 10**12)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // PARTITION_BYTES)
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_every_job_explains_itself():
    import ledgerflow.jobs as jobs

    missing = [name for name in job_names() if not (getattr(jobs, name).__doc__ or "").strip()]
    assert missing == []
