"""Session settings the jobs are designed for.

Jobs never change the caller's session; these are the settings to start a
session with (``spark-submit --conf`` or the builder).  AQE re-plans joins
and shuffle partition counts at run time and splits skewed join partitions;
Arrow batches the few Python steps.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and shuffles.
PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings that keep partitions near ``partition_bytes`` for an input size.

    Scans split files into ``partition_bytes`` pieces.  Shuffles start with
    one partition per ``partition_bytes`` of input; adaptive execution
    coalesces small stages and splits skewed partitions at run time.
    """
    partitions = max(200, -(-int(input_bytes) // int(partition_bytes)))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ledgerflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
