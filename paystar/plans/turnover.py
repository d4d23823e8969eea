"""People who join, leave or stay: what they do to an agency's spending, and who will probably leave next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.sources.tables import Tables

# Years of service from here on are one group.
LONG_SERVICE = 6
# A group's own share of leavers counts as much as that of the wider group once it has so many people.
PRIOR_PEOPLE = 200


def spend_change_drivers(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Each agency's yearly change in spending, split into joiners, leavers and those who stayed.

    Given for years in which the agency also paid someone the year before, so that always ``previous_total + joiners_pay -
    leavers_pay + stayers_change = total``.  Someone who changes agency leaves one and joins the other.  Rows without an
    employee or a known agency are left out; missing compensation counts as 0.
    """
    paid = fact.where("employee_id IS NOT NULL").select(
        "agency_id", "employee_id", "fiscal_year", F.coalesce("total_compensation", F.lit(0)).cast("decimal(14,2)").alias("pay")
    )
    paid = paid.join(dim_agency.select("agency_id", "agency_name"), "agency_id")
    # Every row counts for its own year and as the past of the next one, which brings both together without a self-join.
    year = F.col("fiscal_year")
    roles = F.array(
        F.struct(year.alias("year"), F.lit(None).cast("decimal(14,2)").alias("before"), F.col("pay").alias("now")),
        F.struct((year + 1).cast("smallint").alias("year"), F.col("pay").alias("before"), F.lit(None).cast("decimal(14,2)").alias("now")),
    )
    people = paid.select("agency_name", "employee_id", F.inline(roles)).groupBy("agency_name", "year", "employee_id")
    people = people.agg(F.sum("before").alias("before"), F.sum("now").alias("now"))

    def total(amount: str, where: str = "true") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(where), F.expr(amount))), F.lit(0)).cast("decimal(24,2)")

    totals = people.groupBy("agency_name", F.col("year").alias("fiscal_year")).agg(
        total("before").alias("previous_total"),
        total("now").alias("total"),
        total("now", "before IS NULL").alias("joiners_pay"),
        total("before", "now IS NULL").alias("leavers_pay"),
        total("now - before").alias("stayers_change"),
        (F.count("before") > 0).alias("_before"),
        (F.count("now") > 0).alias("_now"),
    )
    return totals.where("_before AND _now").drop("_before", "_now")


def spend_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spend_change_drivers(t.fact_payroll, t.dim_agency)


def leaver_prediction(fact: DataFrame) -> DataFrame:
    """The chance that each employee of the last two fiscal years is not paid in the year after.

    It is the share of earlier employees who left after as many years of service in the same agency.  Small groups lean on the
    share over all agencies, and that on the share of everyone.  A prediction for a year uses no later year: what is known by then
    is who left after the years before it.  Several rows in a year count once; without any earlier year the chance is a half.
    """
    last = fact.agg(F.max("fiscal_year")).first()[0]
    present = fact.where("employee_id IS NOT NULL").groupBy("employee_id", "fiscal_year").agg(F.min("agency_id").alias("agency"))
    # An employee has one row per fiscal year, so these windows are small.
    career = Window.partitionBy("employee_id").orderBy("fiscal_year")
    stays = F.lead("fiscal_year").over(career) == F.col("fiscal_year") + 1
    people = present.select(
        "employee_id",
        "fiscal_year",
        F.coalesce("agency", F.lit(-1)).alias("agency"),
        F.least(F.row_number().over(career), F.lit(LONG_SERVICE)).alias("service"),
        F.when(stays, 0).otherwise(1).alias("left"),
    )
    # Those to be judged are in the counts with a weight of 0, so that each of their groups is there.
    targets = F.array(*(F.lit(last).cast("smallint") - F.lit(back).cast("smallint") for back in (1, 0)))
    known = people.withColumn("target", F.explode(targets)).where("fiscal_year <= target")
    earlier = F.col("fiscal_year") < F.col("target")
    groups = known.groupBy("target", "service", "agency").agg(
        F.count_if(earlier).alias("people"), F.sum(F.when(earlier, F.col("left")).otherwise(0)).alias("leavers")
    )

    def share(wider: Column, *group: str) -> Column:
        # One row per agency and length of service.
        window = Window.partitionBy("target", *group)
        return (F.sum("leavers").over(window) + PRIOR_PEOPLE * wider) / (F.sum("people").over(window) + PRIOR_PEOPLE)

    everyone = Window.partitionBy("target")
    groups = groups.withColumn("overall", (F.sum("leavers").over(everyone) + 1) / (F.sum("people").over(everyone) + 2))
    groups = groups.withColumn("by_service", share(F.col("overall"), "service"))
    groups = groups.withColumn("leave_probability", share(F.col("by_service"), "service", "agency"))
    rates = groups.select(F.col("target").alias("fiscal_year"), "service", "agency", "leave_probability")
    return people.join(rates, ["fiscal_year", "service", "agency"]).select("employee_id", "fiscal_year", "leave_probability")


def leaver_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaver_prediction(Tables(spark, tables_dir).fact_payroll)


# Reference SQL (DuckDB) stating the same answer, used to test the job ---------------------

SPEND_CHANGE_DRIVERS_SQL = """
WITH p AS (
  SELECT a.agency_name, f.fiscal_year, f.employee_id, sum(coalesce(f.total_compensation, 0)) AS pay
  FROM fact_payroll f JOIN dim_agency a ON a.agency_id = f.agency_id
  WHERE f.employee_id IS NOT NULL
  GROUP BY ALL),
t AS (SELECT agency_name, fiscal_year, sum(pay) AS pay FROM p GROUP BY ALL),
joined AS (SELECT n.agency_name, n.fiscal_year, sum(n.pay) AS pay FROM p n
           WHERE NOT EXISTS (FROM p b WHERE b.agency_name = n.agency_name AND b.employee_id = n.employee_id
                             AND b.fiscal_year = n.fiscal_year - 1) GROUP BY ALL),
gone AS (SELECT b.agency_name, b.fiscal_year + 1 AS fiscal_year, sum(b.pay) AS pay FROM p b
         WHERE NOT EXISTS (FROM p n WHERE n.agency_name = b.agency_name AND n.employee_id = b.employee_id
                           AND n.fiscal_year = b.fiscal_year + 1) GROUP BY ALL),
stayed AS (SELECT n.agency_name, n.fiscal_year, sum(n.pay - b.pay) AS pay
           FROM p n JOIN p b ON b.agency_name = n.agency_name AND b.employee_id = n.employee_id
                            AND b.fiscal_year = n.fiscal_year - 1 GROUP BY ALL)
SELECT n.agency_name, n.fiscal_year, b.pay AS previous_total, n.pay AS total, coalesce(j.pay, 0) AS joiners_pay,
       coalesce(g.pay, 0) AS leavers_pay, coalesce(s.pay, 0) AS stayers_change
FROM t n
JOIN t b ON b.agency_name = n.agency_name AND b.fiscal_year = n.fiscal_year - 1
LEFT JOIN joined j ON j.agency_name = n.agency_name AND j.fiscal_year = n.fiscal_year
LEFT JOIN gone g ON g.agency_name = n.agency_name AND g.fiscal_year = n.fiscal_year
LEFT JOIN stayed s ON s.agency_name = n.agency_name AND s.fiscal_year = n.fiscal_year
"""
