"""Reading the landed and star tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.schemas import SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` with the declared schema of ``name``."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame that Spark knows to be empty when it plans, so joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where(F.lit(False))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return no_rows(spark, SCHEMAS[name])


class Tables:
    """The payroll tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def star(self) -> dict[str, DataFrame]:
        """The five dimensions and the fact, keyed by table name."""
        names = ["dim_agency", "dim_title", "dim_location", "dim_date", "dim_employee", "fact_payroll"]
        return {n: read_table(self.spark, self.tables_dir, n) for n in names}
