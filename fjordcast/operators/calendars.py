"""Generated calendar dimensions: 24 hourly time rows plus an unknown member, and a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Four-hour bands of the day, in order from midnight, with and without their span.
TIME_PERIODS = [
    "Late Night (Midnight-4AM)",
    "Early Morning (4AM-8AM)",
    "Morning (8AM-Noon)",
    "Afternoon (Noon-4PM)",
    "Evening (4PM-8PM)",
    "Night (8PM-Midnight)",
]
TIME_PERIOD_ABBREVS = ["Late Night", "Early Morning", "Morning", "Afternoon", "Evening", "Night"]
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]

TIME_COLUMNS = [
    "timek", "time", "hour", "military_hour", "minute", "second", "minute_of_day",
    "second_of_day", "quarter_hour", "am_pm", "day_night", "day_night_abbrev",
    "time_period", "time_period_abbrev",
]

DATE_COLUMNS = [
    "datek", "date_actual", "epoch", "day_suffix", "day_name", "day_of_week", "day_of_month",
    "day_of_quarter", "day_of_year", "week_of_month", "week_of_year", "week_of_year_iso",
    "month_actual", "month_name", "month_name_abbreviated", "quarter_actual", "quarter_name",
    "year_actual", "first_day_of_week", "last_day_of_week", "first_day_of_month",
    "last_day_of_month", "first_day_of_quarter", "last_day_of_quarter", "first_day_of_year",
    "last_day_of_year", "mmyyyy", "mmddyyyy", "weekend_indr",
]

DATE_START = "2000-01-01"
DATE_DAYS = 29220


def time_dimension(spark: SparkSession) -> DataFrame:
    """dim_time: one row per hour of a day, keyed 0..23, plus the -1 unknown member."""
    ts = F.col("ts")
    h = F.hour(ts)
    m = F.minute(ts)
    q = m - m % 15
    day = h.between(8, 19)
    hours = (
        spark.sql(
            "SELECT explode(sequence(TIMESTAMP_NTZ'2000-01-01 00:00:00', "
            "TIMESTAMP_NTZ'2000-01-01 23:00:00', INTERVAL 1 HOUR)) AS ts"
        )
        .select(
            h.alias("timek"),
            F.date_format(ts, "HH:mm:ss").alias("time"),
            ((h + 11) % 12 + 1).cast("smallint").alias("hour"),
            h.cast("smallint").alias("military_hour"),
            m.alias("minute"),
            F.second(ts).alias("second"),
            (h * 60 + m).alias("minute_of_day"),
            (h * 3600 + m * 60 + F.second(ts)).alias("second_of_day"),
            F.format_string("%02d:%02d – %02d:%02d", h, q, h, q + 14).alias("quarter_hour"),
            F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
            F.when(day, "Day (8AM-8PM)").otherwise("Night (8PM-8AM)").alias("day_night"),
            F.when(day, "Day").otherwise("Night").alias("day_night_abbrev"),
            F.get(F.array(*[F.lit(x) for x in TIME_PERIODS]), F.floor(h / 4).cast("int")).alias("time_period"),
            F.get(F.array(*[F.lit(x) for x in TIME_PERIOD_ABBREVS]), F.floor(h / 4).cast("int")).alias(
                "time_period_abbrev"
            ),
        )
    )
    unknown = spark.createDataFrame(
        [(-1, "00:00:00", 0, 0, 0, 0, 0, 0, "Unknown", "Unknown", "Unknown", "Unk", "Unknown", "Unk")],
        hours.schema,
    )
    return unknown.unionByName(hours)


def date_dimension(spark: SparkSession, start: str = DATE_START, days: int = DATE_DAYS) -> DataFrame:
    """dim_date: one row per day from ``start`` for ``days`` days, with ISO week fields."""
    d = F.col("d")
    dom = F.dayofmonth(d)
    dow0 = F.weekday(d)
    isoyear = F.extract(F.lit("YEAROFWEEK"), d)
    suffix = (
        F.when(dom.isin(1, 21, 31), "st").when(dom.isin(2, 22), "nd").when(dom.isin(3, 23), "rd").otherwise("th")
    )
    quarter_start = F.trunc(d, "quarter")
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d")).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("datek"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        F.concat(dom.cast("string"), suffix).alias("day_suffix"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        (dow0 + 1).alias("day_of_week"),
        dom.alias("day_of_month"),
        (F.datediff(d, quarter_start) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((dom - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%d-W%02d-%d", isoyear, F.weekofyear(d), dow0 + 1).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.get(F.array(*[F.lit(x) for x in QUARTER_NAMES]), F.quarter(d) - 1).alias("quarter_name"),
        isoyear.cast("int").alias("year_actual"),
        F.date_sub(d, dow0).alias("first_day_of_week"),
        F.date_add(d, 6 - dow0).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.rpad(F.date_format(d, "MMddyyyy"), 10, " ").alias("mmddyyyy"),
        (dow0 >= 5).alias("weekend_indr"),
    )
