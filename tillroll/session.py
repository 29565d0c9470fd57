"""Spark session defaults for the library and its checkpoint helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    All times are UTC; adaptive execution coalesces small shuffles and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured for the cluster, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the copy.

    Iterative jobs call this once per round so that a lost executor recomputes
    at most one round.  Without a configured folder the rows are cached in
    executor memory instead, which keeps later rounds from recomputing earlier
    ones but does not survive the loss of an executor.
    """
    if checkpoint_dir(df.sparkSession) is None:
        df = df.cache()
        df.count()
        return df
    return df.checkpoint(eager=True)


def size_shuffles(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 128 << 20) -> int:
    """Set the shuffle partition count for an input of ``input_bytes``.

    Starts with roughly one shuffle partition per ``target_partition_bytes`` of
    input (at least two per core) so that sort and aggregation buffers fit in
    executor memory; adaptive execution then coalesces small partitions and
    splits skewed ones toward the same advisory size.  Returns the count set.
    """
    cores = spark.sparkContext.defaultParallelism
    n = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    return n
