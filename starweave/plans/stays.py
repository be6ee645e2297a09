"""Reports on travellers' stays, from the raw arrival records.

Each record counts once, so these reports don't multiply rows as the arrivals fact
does where a country code matches several countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import (date_sequence, sas_days_to_date, truncate_to_int,
                                         weekday_from_sunday1)
from starweave.plans.arrivals import Star, read_raw
from starweave.sources.tables import read_table

ADMITTED_FOR_STATUS = "D/S"  # duration of status: no date to leave by


def _dates() -> tuple[Column, Column]:
    return sas_days_to_date("arrdate").alias("arrived"), sas_days_to_date("depdate").alias("left")


def arrivals_by_citizenship_month(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Arrivals per citizenship country and arrival month, with the median stay in days.

    A record counts once per country that its code stands for.  The crosswalk is
    bounded by the country list, so it is broadcast.
    """
    codes = F.broadcast(crosswalk.where("i94_code IS NOT NULL AND alpha3 IS NOT NULL")
                        .select("i94_code", F.col("alpha3").alias("CountryCitizenship")).distinct())
    rows = records.select(truncate_to_int("i94cit").alias("i94_code"), *_dates())
    stay = F.date_diff("left", "arrived")
    return (rows.where("arrived IS NOT NULL").join(codes, "i94_code", "left")
            .withColumn("stay", F.when(stay >= 0, stay))
            .groupBy("CountryCitizenship", F.year("arrived").alias("year"),
                     F.month("arrived").alias("month"))
            .agg(F.count(F.lit(1)).alias("arrivals"), F.count("stay").alias("departed"),
                 F.percentile("stay", 0.5).alias("median_stay")))


def daily_presence(records: DataFrame, first: str, last: str) -> DataFrame:
    """Arrivals, departures and travellers in the country on every day from first to last.

    Records are counted per date first; the running sum goes over one row per day.
    """
    dated = records.select(*_dates())

    def per_day(day: Column, rows: DataFrame, name: str, sign: int = 1) -> DataFrame:
        counts = {c: F.lit(0) for c in ("arrivals", "departures", "change")}
        counts[name] = F.count(F.lit(1)) * sign
        return rows.groupBy(day.alias("Date")).agg(*[v.alias(k) for k, v in counts.items()])

    stayed = dated.where("left IS NULL OR left >= arrived")
    calendar = records.sparkSession.range(1).select(
        date_sequence(F.lit(first).cast("date"), F.lit(last).cast("date")).alias("Date"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("arrivals", "departures", "change")])
    changes = (calendar.union(per_day(F.col("arrived"), dated, "arrivals"))
               .union(per_day(F.col("left"), dated, "departures"))
               .union(per_day(F.col("arrived"), stayed, "change"))
               .union(per_day(F.date_add("left", 1), stayed, "change", -1))
               .where("Date IS NOT NULL").groupBy("Date")
               .agg(*[F.sum(c).alias(c) for c in ("arrivals", "departures", "change")]))
    day = F.col("Date")
    return (changes.withColumn("present", F.sum("change").over(
                Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)))
            .where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .select("Date", F.dayofmonth(day).alias("Day"), F.month(day).alias("Month"),
                    F.year(day).alias("Year"), weekday_from_sunday1(day).alias("DayOfWeek"),
                    F.weekofyear(day).alias("WeekOfYear"), "arrivals", "departures", "present"))


def admission_limit() -> Column:
    """The date that a record's traveller is admitted until; NULL if there is none."""
    text = F.col("dtaddto")
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "MMddyyyy"))


def overstays_by_month(records: DataFrame) -> DataFrame:
    """Per month of the admission limit and visa type: who left by then, later or not yet."""
    rows = records.select("visatype", admission_limit().alias("until"),
                          sas_days_to_date("depdate").alias("left")).where("until IS NOT NULL")
    late = F.col("left") > F.col("until")
    return rows.groupBy(F.year("until").alias("limit_year"), F.month("until").alias("limit_month"),
                        "visatype").agg(
        F.count(F.lit(1)).alias("due"), F.count_if(F.col("left") <= F.col("until")).alias("in_time"),
        F.count_if(late).alias("late"), F.count_if(F.col("left").isNull()).alias("not_departed"),
        F.avg(F.when(late, F.date_diff("left", "until"))).alias("mean_days_late"))


def overstays_by_visa(records: DataFrame) -> DataFrame:
    """Per visa type: who left by the date they were admitted until, later or not yet."""
    text, limit = F.col("dtaddto"), admission_limit()
    rows = records.select("visatype", (text == ADMITTED_FOR_STATUS).alias("free"),
                          limit.alias("until"), sas_days_to_date("depdate").alias("left"))
    late = F.col("left") > F.col("until")
    return rows.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if("free").alias("no_limit"),
        F.count_if(F.col("until").isNull() & ~F.coalesce("free", F.lit(False))).alias("unknown_limit"),
        F.count_if(F.col("left") <= F.col("until")).alias("in_time"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("until").isNotNull() & F.col("left").isNull()).alias("not_departed"),
        F.avg(F.when(late, F.date_diff("left", "until"))).alias("mean_days_late"))


def run_arrivals_by_citizenship_month(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    raw = read_raw(spark, root)
    return arrivals_by_citizenship_month(raw["arrival_records"], Star(raw).crosswalk)


def run_daily_presence(spark: SparkSession, root: str, first: str = "2016-01-01",
                       last: str = "2016-12-31") -> DataFrame:
    sw_session.configure(spark)
    return daily_presence(read_table(spark, root, "arrival_records"), first, last)


def run_overstays_by_visa(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return overstays_by_visa(read_table(spark, root, "arrival_records"))


def run_overstays_by_month(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return overstays_by_month(read_table(spark, root, "arrival_records"))


# ------------------------------------------------------------------ DuckDB statements of the results

OVERSTAYS_BY_MONTH_SQL = """
WITH r AS (SELECT visatype, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS l,
                  CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
                       THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
           FROM arrival_records)
SELECT CAST(year(u) AS INTEGER) AS limit_year, CAST(month(u) AS INTEGER) AS limit_month, visatype,
       count(*) AS due, count(*) FILTER (WHERE l <= u) AS in_time, count(*) FILTER (WHERE l > u) AS late,
       count(*) FILTER (WHERE l IS NULL) AS not_departed, avg(l - u) FILTER (WHERE l > u) AS mean_days_late
FROM r WHERE u IS NOT NULL GROUP BY ALL
"""

DAILY_PRESENCE_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY)),
r AS (SELECT DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS a,
             DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS l FROM arrival_records)
SELECT day AS "Date", CAST(day(day) AS INTEGER) AS "Day", CAST(month(day) AS INTEGER) AS "Month",
       CAST(year(day) AS INTEGER) AS "Year", CAST(dayofweek(day) + 1 AS INTEGER) AS "DayOfWeek",
       CAST(weekofyear(day) AS INTEGER) AS "WeekOfYear", count(*) FILTER (WHERE a = day) AS arrivals,
       count(*) FILTER (WHERE l = day) AS departures,
       count(*) FILTER (WHERE a <= day AND (l IS NULL OR l >= day)) AS present
FROM d CROSS JOIN r GROUP BY day
"""

OVERSTAYS_BY_VISA_SQL = """
WITH r AS (
  SELECT visatype, dtaddto, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS l,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS u
  FROM arrival_records)
SELECT visatype, count(*) AS arrivals, count(*) FILTER (WHERE dtaddto = 'D/S') AS no_limit,
       count(*) FILTER (WHERE u IS NULL AND dtaddto IS DISTINCT FROM 'D/S') AS unknown_limit,
       count(*) FILTER (WHERE l <= u) AS in_time, count(*) FILTER (WHERE l > u) AS late,
       count(*) FILTER (WHERE u IS NOT NULL AND l IS NULL) AS not_departed,
       avg(l - u) FILTER (WHERE l > u) AS mean_days_late
FROM r GROUP BY visatype
"""
