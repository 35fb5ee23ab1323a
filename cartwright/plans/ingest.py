"""The daily ingest: flatten landed records, clean them, publish them, load typed tables.

Stages and what they write (P is the run's target prefix):

    extract   flat raw datasets, CSV with a header        P/raw/<name>
    clean     cleaned datasets                             P/clean/<name>_clean
    stage     published cleaned datasets                   P/cleaned/<name>_clean
    load      typed tables (and rejected records)          catalog tables + P/rejects/<name>

Each (stage, dataset) records a completion marker with its row count once its output is fully
written. A rerun skips what is marked complete and redoes the rest in full, so a refresh that
stopped anywhere finishes with exactly what one uninterrupted run writes. Tables switch to their
new files only after those are complete.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwright.operators.clean import clean_dataset, cleaning_stats, standard_names, standardize_columns
from cartwright.operators.conform import conform_rows
from cartwright.operators.flatten import flatten_records
from cartwright.plans import quality
from cartwright.schemas import HIDDEN_COLUMNS, TABLES, TableDef
from cartwright.session import LOAD_PLANNING, cut_lineage, ensure_checkpoint_dir, join_path, run_folder, scoped_conf
from cartwright.sources.publish import point_table, table_replace
from cartwright.sources.staged import bind_staged, read_raw_csv, read_staged_files, split_records, write_csv

DATASETS = ("products", "users", "carts")
PUBLISHED_AT_ONCE = 8


def load_time() -> datetime:
    """The current time (UTC), which loads stamp on their rows unless the caller gives another."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def flatten_dataset(df: DataFrame) -> DataFrame:
    """Flat raw rows of a landed dataset (structs opened, arrays kept whole)."""
    return flatten_records(df)


def clean_report(flat: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cleaned datasets and one row of cleaning counts per dataset."""
    cleaned = {name: clean_dataset(df) for name, df in flat.items()}
    stats = None
    for name, df in flat.items():
        part = cleaning_stats(name, df, standardize_columns(df).columns)
        stats = part if stats is None else stats.unionByName(part)
    return cleaned, stats


def load_table(bound: DataFrame, table: TableDef, loaded_at: datetime) -> DataFrame:
    """Per staged record: accepted flag, typed values and audit times, and rejection reasons."""
    return conform_rows(bound, table, loaded_at)


def staged_load(staged: DataFrame, table: TableDef, loaded_at: datetime) -> DataFrame:
    """Typed load of the staged records of one table (files ``<table>_clean/...``)."""
    bound = bind_staged(staged, f"{table.name}_clean/", table.names)
    return load_table(bound, table, loaded_at)


def accepted_rows(loaded: DataFrame, table: TableDef) -> DataFrame:
    """The table rows of a load: accepted records, typed columns and audit times."""
    return loaded.where("accepted").select(*table.names, *table.audit_columns)


def visible(loaded: DataFrame, table: TableDef) -> DataFrame:
    """A load's per-record outcome without the columns never returned (passwords)."""
    hidden = set(HIDDEN_COLUMNS.get(table.name, ()))
    return loaded.select(*[c for c in loaded.columns if c not in hidden and c not in ("reasons", "original")])


def publish_table(spark: SparkSession, loaded: DataFrame, table: TableDef, root: str) -> str:
    """Write rejected records with their reasons, then replace the table with accepted rows."""
    loaded.where(~F.col("accepted")).select("file", "record_no", "reasons", "original").write.mode("overwrite").parquet(
        join_path(root, "rejects", table.name))
    return table_replace(spark, accepted_rows(loaded, table), table.name, table.comment, join_path(root, "tables"),
                         cluster_by=tuple(table.cluster_by))


def clean_csv_folder(staged: DataFrame, prefix: str) -> DataFrame:
    """Clean every staged file on its own and publish it under ``<prefix>cleaned/``; counts per file.

    Files and their columns are taken from the data: record 0 holds a file's column names. Names that
    become empty or equal by cleaning are an error, raised before anything is written. All files are
    cleaned together in one pass over the records; each is then published from its own part of the result.
    """
    spark = staged.sparkSession
    headers = staged.where("record_no = 0").select("file", F.col("record").cast("string")).orderBy("file").collect()
    columns = {name: standard_names(next(csv.reader(io.StringIO(header, newline=""), skipinitialspace=True)))
               for name, header in headers}
    files = spark.createDataFrame(
        [(name, number, len(names), ",".join(names)) for number, (name, names) in enumerate(columns.items())],
        "file string, number int, width int, column_names string")
    records = split_records(staged, max(map(len, columns.values()), default=1)).join(files, "file").select(
        "number", F.slice("fields", 1, F.col("width")).alias("fields"))
    folder = run_folder(spark, "cleaned_records")
    records.groupBy("number", "fields").agg(F.count(F.lit(1)).alias("copies")).select(
        "*", F.exists("fields", lambda value: value.isNotNull()).alias("filled")).write.partitionBy(
        "number").parquet(folder)
    rows = spark.read.schema("fields array<string>, copies long, filled boolean, number int").parquet(folder)

    def publish(number: int, name: str) -> None:
        mine = rows.where((F.col("number") == number) & F.col("filled"))
        write_csv(mine.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(columns[name])]),
                  f"{prefix}cleaned/{name}")

    with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
        list(pool.map(publish, range(len(columns)), columns))
    counts = rows.groupBy("number").agg(
        F.sum("copies").alias("rows_in"), F.sum(F.col("copies") - 1).alias("repeats_removed"),
        F.count_if(~F.col("filled")).alias("empty_removed"), F.count_if("filled").alias("rows_out"))
    return files.join(counts, "number", "left").na.fill(0).select(
        "file", "rows_in", "repeats_removed", "empty_removed", "rows_out", "column_names")


# Resumable refresh.

def _marker_path(prefix: str, stage: str, dataset: str) -> str:
    return join_path(prefix, "_state", stage, dataset)


def read_marker(spark: SparkSession, prefix: str, stage: str, dataset: str) -> dict | None:
    """The completion record of one (stage, dataset), or None when it did not complete."""
    try:
        rows = spark.read.json(_marker_path(prefix, stage, dataset)).collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def write_marker(spark: SparkSession, prefix: str, stage: str, dataset: str, **values) -> None:
    record = {"stage": stage, "dataset": dataset, **values}
    spark.createDataFrame([record]).coalesce(1).write.mode("overwrite").json(_marker_path(prefix, stage, dataset))


def daily_refresh(spark: SparkSession, landed: dict[str, DataFrame], prefix: str,
                  loaded_at: datetime | None = None) -> DataFrame:
    """Run (or finish) the daily refresh into ``prefix``; rows per stage and dataset.

    Raises when a stage fails; the completion markers make the rerun resume where it stopped. All tables
    get the load time of the first run: ``loaded_at``, or the time when it began.
    """
    ensure_checkpoint_dir(spark)
    counts: list[tuple[str, str, int]] = []

    def run(stage: str, dataset: str, action) -> dict:
        done = read_marker(spark, prefix, stage, dataset)
        if done is None:
            values = action()
            write_marker(spark, prefix, stage, dataset, **values)
            done = read_marker(spark, prefix, stage, dataset)
        return done

    began = run("begin", "all", lambda: {"loaded_at": (loaded_at or load_time()).isoformat()})
    loaded_at = datetime.fromisoformat(began["loaded_at"])

    for name in DATASETS:
        raw_path = join_path(prefix, "raw", name)

        def extract(name=name, raw_path=raw_path):
            return {"rows": write_csv(flatten_dataset(landed[name]), raw_path)}
        counts.append(("extract", name, run("extract", name, extract)["rows"]))

    for name in DATASETS:
        raw_path = join_path(prefix, "raw", name)
        clean_path = join_path(prefix, "clean", f"{name}_clean")

        def clean(name=name, raw_path=raw_path, clean_path=clean_path):
            return {"rows": write_csv(clean_dataset(read_raw_csv(spark, raw_path)), clean_path)}
        counts.append(("clean", name, run("clean", name, clean)["rows"]))

    for name in DATASETS:
        clean_path = join_path(prefix, "clean", f"{name}_clean")
        staged_path = join_path(prefix, "cleaned", f"{name}_clean")

        def stage(clean_path=clean_path, staged_path=staged_path):
            return {"rows": write_csv(read_raw_csv(spark, clean_path), staged_path)}
        counts.append(("stage", name, run("stage", name, stage)["rows"]))

    tables = {}
    for name in DATASETS:
        table = TABLES[name]
        staged_path = join_path(prefix, "cleaned", f"{name}_clean")

        def load(table=table, staged_path=staged_path):
            loaded = load_table(read_staged_files(spark, staged_path, table.names), table, loaded_at)
            with scoped_conf(spark, LOAD_PLANNING):
                loaded = cut_lineage(loaded)
            location = publish_table(spark, loaded, table, prefix)
            stats = loaded.agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")).first()
            return {"rows": int(stats["a"]), "rejected": int(stats["r"]), "location": location}
        done = run("load", name, load)
        point_table(spark, name, done["location"], table.comment, join_path(prefix, "tables"))
        counts.append(("loaded", name, done["rows"]))
        counts.append(("rejected", name, done["rejected"]))
        tables[name] = spark.read.parquet(done["location"])

    summary = quality.load_summary(tables["products"], tables["users"], tables["carts"])
    issues = quality.load_issues(tables["products"], tables["users"], tables["carts"])
    summary.write.mode("overwrite").parquet(join_path(prefix, "verify", "load_summary"))
    issues.write.mode("overwrite").parquet(join_path(prefix, "verify", "load_issues"))
    return spark.createDataFrame(counts, "stage string, dataset string, rows bigint")



def refreshed_tables(spark: SparkSession, prefix: str) -> DataFrame:
    """Row counts of the tables a completed refresh into ``prefix`` loaded."""
    parts = []
    for name in DATASETS:
        done = read_marker(spark, prefix, "load", name)
        if done is None:
            raise RuntimeError(f"the refresh into {prefix} has not loaded {name}")
        parts.append(spark.read.parquet(done["location"]).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refreshed_table(spark: SparkSession, prefix: str, name: str) -> DataFrame:
    """The table ``name`` as the refresh into ``prefix`` loaded it."""
    done = read_marker(spark, prefix, "load", name)
    if done is None:
        raise RuntimeError(f"the refresh into {prefix} has not loaded {name}")
    return spark.read.parquet(done["location"])
