"""Comparing the decoded tables with the raw feed they came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.payloads import decode_payload_lines

NOT_COMPARED = ("id", "fetched_at")


def newest_records(decoded: DataFrame, source: str) -> DataFrame:
    """The latest wholly valid feed record of each id of a source: id, _record."""
    valid = decoded.where((F.col("source") == source) & (F.col("status") == "parsed") & F.col("record_id").isNotNull())
    return valid.groupBy(F.col("record_id").alias("id")).agg(
        F.max_by(f"{source}_record", F.struct("fetched_at", "line_id")).alias("_record"))


def compare_with_feed(table: DataFrame, records: DataFrame, name: str) -> DataFrame:
    """Ids of a table that disagree with the feed: dataset, id, status, fields.

    A field differs if no row of the id holds the feed's value in it; nulls are equal, and structs and lists
    compare as a whole.
    """
    fields = sorted(c for c in table.columns if c not in NOT_COMPARED)
    rows = table.where("id IS NOT NULL").withColumnRenamed("id", "_id")
    joined = rows.join(records, rows["_id"] == records["id"], "full")
    held = [F.max(F.col(f"`{c}`").eqNullSafe(F.col("_record")[c])).alias(f"_held_{i}") for i, c in enumerate(fields)]
    found = joined.groupBy(F.coalesce("_id", "id").alias("id")).agg(
        F.count("_id").alias("_rows"), F.count("_record").alias("_fed"), *held)
    differing = F.filter(F.array(*[F.when(~F.col(f"_held_{i}"), F.lit(c)) for i, c in enumerate(fields)]),
                         lambda c: c.isNotNull())
    status = F.when(F.col("_rows") == 0, "only_feed").when(F.col("_fed") == 0, "only_table").when(
        F.size(differing) > 0, "different")
    return found.withColumn("status", status).where("status IS NOT NULL").select(
        F.lit(name).alias("dataset"), "id", "status", F.when(F.col("status") == "different", differing).alias("fields"))


def reconcile_feed_with_tables(payload_lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every record that is missing in the feed or in its table, or differs between them."""
    decoded = decode_payload_lines(payload_lines)
    return reduce(DataFrame.unionByName, [compare_with_feed(table, newest_records(decoded, name), name)
                                          for name, table in tables.items()])
