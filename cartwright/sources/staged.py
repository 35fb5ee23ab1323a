"""Staged CSV: the bulk load's dialect, over landed records or over published files.

The dialect: comma-separated fields, optional double quotes (inside them commas and newlines are
literal and a doubled quote is one quote), spaces around unquoted values trimmed, the tokens
NULL, null, None and the empty value (quoted or not) read as null, invalid UTF-8 bytes replaced by
U+FFFD, missing trailing fields null and surplus fields ignored. Spark's CSV parser implements
all of it; only the extra null tokens need a projection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("NULL", "null", "None", "")

LOAD_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

# Commas outside double quotes separate header names.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def null_tokens(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


def _text(record: Column) -> Column:
    return record.cast("string")


def header_widths(staged: DataFrame) -> DataFrame:
    """Per staged file: the field count N fixed by its header record (record 0)."""
    return staged.where(F.col("record_no") == 0).select(
        "file", F.size(F.split(_text(F.col("record")), _FIELD_SEPARATOR)).alias("_width"))


def split_records(staged: DataFrame, width: int) -> DataFrame:
    """Data records with their fields parsed into an array of ``width`` strings.

    The record is parsed once into a struct column of its own; the null-token projection then
    reads that column, so the optimizer never copies the parse into each field.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(1, width + 1)])
    parsed = staged.where(F.col("record_no") > 0).select(
        "file", "record_no", F.from_csv(_text(F.col("record")), schema.simpleString(), LOAD_DIALECT).alias("_p"))
    return parsed.select(
        "file", "record_no",
        F.array(*[null_tokens(F.col("_p").getField(f"f{i}")) for i in range(1, width + 1)]).alias("fields"))


def scan_staged_csv(staged: DataFrame) -> DataFrame:
    """One row per (file, data record, position 1..N) with the field's value.

    N comes from each file's header. The widest header is read first (a one-number aggregate)
    to size the parse; the per-file widths are a table with one row per file.
    """
    widths = header_widths(staged)
    widest = widths.agg(F.max("_width")).first()[0] or 0
    if widest == 0:
        spark = staged.sparkSession
        return spark.createDataFrame([], "file string, record_no bigint, position int, value string")
    records = split_records(staged, widest).join(widths, "file")
    exploded = records.select("file", "record_no", "_width", F.posexplode("fields").alias("_pos", "value"))
    return exploded.where(F.col("_pos") < F.col("_width")).select(
        "file", "record_no", (F.col("_pos") + 1).cast("int").alias("position"), "value")


def bind_staged(staged: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Records of files under ``prefix`` with fields bound to ``columns`` by position."""
    mine = staged.where(F.col("file").startswith(prefix))
    parsed = split_records(mine, len(columns))
    return parsed.select("file", "record_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def read_staged_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Published CSV files (with a header line) read in the load dialect, bound by position."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", "true").option("multiLine", "true")
          .options(**LOAD_DIALECT)
          .csv(path))
    return df.select(
        F.input_file_name().alias("file"), F.lit(None).cast("bigint").alias("record_no"),
        *[null_tokens(F.col(c)).alias(c) for c in columns])


# Writing CSV for interchange: values quoted where needed, spaces kept. A null is nothing between two
# commas and empty text is a pair of quotes; readers tell them apart if no text means null.
WRITE_DIALECT = {
    "header": "true",
    "compression": "gzip",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Values may hold line breaks, so one task has to read a whole file.
FILE_ROWS = 500_000

NO_TEXT_IS_NULL = "\0null\0"

READ_DIALECT = {
    "header": "true",
    "escape": '"',
    "nullValue": NO_TEXT_IS_NULL,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def to_csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs) as JSON text, so every column can go to CSV."""
    return df.select(*[
        F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> int:
    """Overwrite ``path`` with ``df`` as CSV files with a header; nested values as JSON text.

    A file has at most ``file_rows`` rows. Returns the number of rows written, counted during the write itself.
    """
    counted = Observation(f"rows_{uuid.uuid4().hex}")
    to_csv_ready(df).observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        maxRecordsPerFile=file_rows, **WRITE_DIALECT).csv(path)
    return int(counted.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with its declared (flat) schema."""
    return spark.read.schema(schema).options(**READ_DIALECT).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw or cleaned CSV dataset with its header names and every field as text.

    Types are not inferred: inference would turn '3' into 3.0, strip leading zeros and read
    'NA' as missing, so text stays text until the typed load converts it.
    """
    header = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header.columns])
    return spark.read.schema(schema).options(
        header="true", multiLine="true", escape='"', ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", nullValue=NO_TEXT_IS_NULL).csv(path)
