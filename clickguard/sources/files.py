"""Hand-over files: headered CSV folders and parquet tables.

Stages hand over through files. CSV keeps the mail service's text columns
readable by other tools; parquet is used for intermediate tables that cut a
long lineage (``materialize``), in the shared work folder of the session.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.session import work_dir

# CSV dialect used for hand-over files: a header row, '"' quoting with doubled
# quotes inside values, every non-null string quoted so an empty string and a
# null stay distinct, and no whitespace trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


# About as much text goes into one CSV file, since a single task reads it.
CSV_FILE_BYTES = 64 * 2**20


def _rows_per_file(df: DataFrame, file_bytes: int) -> int:
    """How many rows of average length make up ``file_bytes`` of CSV text."""
    row_bytes = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 1 for c in df.columns)
    average = df.agg(F.avg(row_bytes)).first()[0]
    return max(1, int(file_bytes / average)) if average else 0


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", file_bytes: int = CSV_FILE_BYTES) -> None:
    """Write a headered CSV folder, replacing an earlier one; nested columns go as JSON text.

    A task with more text than ``file_bytes`` writes several files, so that the
    folder is read by many tasks however much each of them wrote.
    """
    out = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
        else F.col(f.name)
        for f in df.schema.fields
    ])
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", _rows_per_file(out, file_bytes)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV folder written by ``write_csv``.

    With an explicit ``schema`` the types are exact; without one they are
    inferred. ``multi_line`` lets quoted values hold newlines; it reads each
    file in a single task, which is why ``write_csv`` bounds their size.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None where nothing is stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The highest n of the complete tables ``v0``, ``v1``, ... in ``store``, or None without any."""
    version = None
    while stored_table(spark, f"{store}/v{0 if version is None else version + 1}") is not None:
        version = 0 if version is None else version + 1
    return version


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh parquet table in the shared work folder and read it back.

    Cuts the lineage so later steps (fills, sampling, training) reuse one
    computed result instead of recomputing from the raw log.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
