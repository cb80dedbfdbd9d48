"""Where jobs write: the work root comes from the session."""

from __future__ import annotations

from ledgerflow.config import ROOT_CONF, checkpoint_dir, fresh_dir, warehouse_for, work_root


def test_explicit_root_wins(spark):
    root = spark.conf.get(ROOT_CONF)
    assert work_root(spark) == root.rstrip("/")
    assert fresh_dir(spark, "exports/x").startswith(root.rstrip("/") + "/exports/x/")
    assert fresh_dir(spark, "exports/x") != fresh_dir(spark, "exports/x")


def test_warehouses_differ_per_source(spark):
    a = warehouse_for(spark, "/data/feed-a")
    assert a == warehouse_for(spark, "/data/feed-a/")
    assert a != warehouse_for(spark, "/data/feed-b")


def test_checkpoint_dir_is_set(spark):
    assert checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
