"""People over time and under several spellings: dated status versions and probable typos in names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.star import PERSON
from paystar.plans.loads import seeded_warehouse
from paystar.session import fresh_dir


def status_versions(staging: DataFrame) -> DataFrame:
    """Each person's leave statuses as versions with the fiscal years they cover.

    The staged row with the highest raw id gives a person's status of a year.  A version starts in the first year and
    whenever the status differs from that of the person's last recorded year, NULL being a status like others.  It lasts until the
    year before the next version; the last one is open and current.  People without a start date are left out, because
    nothing tells them from namesakes.
    """
    years = staging.where("agency_start_date IS NOT NULL").groupBy(*PERSON, "fiscal_year")
    years = years.agg(F.max_by("leave_status", "raw_id").alias("leave_status"))
    # A person has one row per fiscal year, so these windows are small.
    in_order = Window.partitionBy(*PERSON).orderBy("fiscal_year")
    before = F.lag(F.struct("leave_status")).over(in_order)
    starts = years.withColumn("_starts", before.isNull() | ~before["leave_status"].eqNullSafe(F.col("leave_status"))).where("_starts")
    following = F.lead("fiscal_year").over(in_order)
    return starts.select(
        *PERSON,
        "leave_status",
        F.col("fiscal_year").alias("valid_from"),
        (following - 1).cast("smallint").alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def employee_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status versions of everyone in the staged history, written to a table."""
    wh = seeded_warehouse(spark, tables_dir, with_star=False)
    wh.stage()
    folder = fresh_dir(spark, "status-history")
    status_versions(wh.staging()).write.parquet(folder)
    return spark.read.parquet(folder)


def misspelled_employees(employees: DataFrame) -> DataFrame:
    """Pairs of employees with one start date whose names differ by one character in either the first or the last name.

    Names are compared without outer spaces and in lower case; the other name must be equal.  Two names at such a distance have
    a spelling in common once each may lose one character.  People are joined on that, so not even those who share
    a frequent name and a start date are all compared with each other.  Rows with a missing name or date are left out.
    """
    clean = {name: F.lower(F.trim(name)) for name in ("first_name", "last_name")}
    people = employees.select("employee_id", "agency_start_date", *(column.alias(name) for name, column in clean.items()))
    people = people.dropna().distinct()
    ways = F.array(
        F.struct(F.lit("first_name").alias("differing_name"), F.col("last_name").alias("same"), F.col("first_name").alias("name")),
        F.struct(F.lit("last_name").alias("differing_name"), F.col("first_name").alias("same"), F.col("last_name").alias("name")),
    )
    ways = people.select("employee_id", "agency_start_date", F.inline(ways))
    shorter = F.expr("transform(sequence(1, length(name)), at -> overlay(name PLACING '' FROM at FOR 1))")
    spellings = F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, shorter).otherwise(F.array())))
    known = ways.withColumn("spelling", F.explode(spellings))
    a, b = known.alias("a"), known.alias("b")
    met = a.join(b, ["agency_start_date", "differing_name", "same", "spelling"]).where("a.employee_id < b.employee_id")
    near = met.where(F.levenshtein("a.name", "b.name", 1) == 1)
    return near.select(F.col("a.employee_id"), F.col("b.employee_id").alias("other_id"), "differing_name").distinct()
