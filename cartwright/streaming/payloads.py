"""Streaming decode of the raw JSON line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import join_path
from cartwright.sources import payloads
from cartwright.streaming.runner import run_until_caught_up


def ingest_payload_stream(stream: DataFrame, out: str) -> None:
    """Decode each micro-batch exactly as the batch decoder does and route its output.

    Each batch writes its records per source, its quarantined lines and its per-line status
    under a folder named by the batch id, replacing it when a batch is retried, so a restart
    neither loses nor repeats lines.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = payloads.decode_payload_lines(batch).cache()
        part = f"batch={batch_id:012d}"
        for source in payloads.SOURCES:
            payloads.source_records(decoded, source).write.mode("overwrite").parquet(
                join_path(out, "records", source, part))
        payloads.quarantined(decoded).write.mode("overwrite").parquet(join_path(out, "quarantine", part))
        payloads.payload_status(decoded).write.mode("overwrite").parquet(join_path(out, "status", part))
        decoded.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(write), join_path(out, "_checkpoints", "payloads"),
                        "payload_ingest")


def read_status(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "status")).drop("batch")
