"""State demand kept current while run files of the history arrive.

A file stream over the run files (declared all-text schema, one run per
micro-batch in arrival order) feeds a streaming aggregation: appearance
counts per state label on comparable edges. The running counts live in
the state store under the checkpoint; after every batch the complete
updated table is written as ``<out>/batch_id=<n>``, and readers take the
newest one. A restart resumes from the checkpoint and a replayed batch
rewrites its own folder.

Batches follow one another, so a large run must be read by several tasks.
Parquet files are split between row groups only: write run files with
``RUN_FILE_WRITE``. A file with a single row group is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.operators import network
from freightlens.sources.tables import FREIGHT_HISTORY

#: Write options for run files: row groups of about a megabyte, which tasks read side by side.
RUN_FILE_WRITE = {"parquet.block.row.count.limit": 50_000}

#: Least bytes of a run file for a task. Spark's own 4 MB would leave most cores idle in a batch.
_TASK_BYTES = 2 ** 20


def _write_table(df: DataFrame, batch_id: int, out_root: str) -> None:
    # The complete table has one row per state label: a single small file.
    df.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")


def run_state_demand(spark: SparkSession, runs: str, out_root: str, checkpoint: str,
                     files_per_batch: int = 1, state_partitions: int = 1) -> None:
    """Fold every landed run file into the running state demand, then stop.

    The state holds one row per state label, so one state partition
    suffices at any history size; their number is fixed in the checkpoint
    when the query first starts.
    """
    stream = (spark.readStream.schema(FREIGHT_HISTORY)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(runs))
    edges = network.route_edges(stream, "state")
    counts = (edges.select(F.explode(F.array("source", "target")).alias("label"))
              .groupBy("label").agg(F.count(F.lit(1)).alias("size")))
    settings = {"spark.sql.shuffle.partitions": str(state_partitions),
                "spark.sql.files.openCostInBytes": str(_TASK_BYTES)}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = (counts.writeStream.outputMode("complete")
                 .foreachBatch(lambda df, bid: _write_table(df, bid, out_root))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination()


def latest_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The complete table written after the newest batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
           if st.isDirectory() and st.getPath().getName().startswith("batch_id=")]
    schema = T.StructType([T.StructField("label", T.StringType()),
                           T.StructField("size", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_root}/batch_id={max(ids)}")
