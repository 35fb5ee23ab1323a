"""Running a streaming query over what has landed, with durable state and exactly-once sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartwright.session import join_path, scoped_conf
from cartwright.sources.tables import read_table, table_path

# Deduplication keeps one key per distinct row ever seen; RocksDB holds that state on local
# disk of the executors (checkpointed to the shared folder) instead of the JVM heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def landing_stream(spark: SparkSession, folder: str, schema, file_pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only names matching
    ``file_pattern``), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stream of a landed table, which is one file or a folder of files."""
    table, path = read_table(spark, data_dir, name), table_path(data_dir, name)
    if any(f"/{name}.parquet/" in file for file in table.inputFiles()):
        return landing_stream(spark, path, table.schema)
    return landing_stream(spark, data_dir, table.schema, f"{name}.parquet")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    spark = SparkSession.getActiveSession()
    with scoped_conf(spark, STATE_STORE):
        query = (writer.option("checkpointLocation", checkpoint)
                 .queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_writer(path: str):
    """foreachBatch sink for complete-mode results: each batch writes its full result under its
    own batch folder (rewriting it if the batch is retried), and readers take the latest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(path, f"batch={batch_id:012d}"))
    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The result written by the latest completed batch of a ``snapshot_writer`` sink."""
    batches = spark.read.parquet(path)
    latest = batches.agg({"batch": "max"}).first()[0]
    return batches.where(batches["batch"] == latest).drop("batch")
