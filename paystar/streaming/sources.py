"""Streaming sources of deliveries and landed records.

Deliveries reach the warehouse in one of two shapes:

* a landing folder of CSV files, read with Spark's ``binaryFile`` source (one row per file
  with its path, modification time and bytes), or
* an append-only Parquet landing table with one row per delivery
  (``file_name``, ``modified_at``, ``body``), where each new Parquet file is new input.

Both become the same columns, so the loads do not care which one fed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.schemas import DROPS_SCHEMA, RAW_SCHEMA


def csv_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries from a folder of CSV files, oldest modification time first."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def table_stream(spark: SparkSession, path: str, schema=DROPS_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of an append-only Parquet table read as a stream (``path`` may be a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw records read as a stream."""
    return table_stream(spark, path, RAW_SCHEMA)
