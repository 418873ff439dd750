"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import period_label, period_start, weekday
from marketlens.functions.expressions import sql_literal
from marketlens.period import Period
from marketlens.rules import CALENDAR


def dim_dates(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build the date dimension, with one row of calendar attributes per day in ``period``."""
    days = spark.range(0, (period.end - period.start).days, numPartitions=1).selectExpr(
        f"{sql_literal(period.start)} + int(id) AS date_day"
    )
    start_date_columns = {
        f"{grain}_start_date": period_start("date_day", grain)
        for grain in ("week", "month", "quarter", "year")
    }
    return days.selectExpr(
        "date_day",
        "bigint(year(date_day)) AS year",
        "bigint(quarter(date_day)) AS quarter",
        "bigint(month(date_day)) AS month",
        "bigint(weekofyear(date_day)) AS iso_week",
        "bigint(day(date_day)) AS day_of_month",
    ).withColumns(
        {
            "day_of_week": weekday("date_day"),
            **start_date_columns,
            "year_quarter": period_label("date_day", "quarter"),
            "year_month": period_label("date_day", "month"),
        }
    )
