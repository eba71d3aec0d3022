"""Fixed-point unit conversions for weather readings.

Both conversions take and return decimal(35,4).  The Celsius factor is the
decimal 0.555556 (5/9 to six places) so that 212 F gives 100.0001 C; the
argument is narrowed to decimal(20,4) first so that the product keeps all of
its digits before the single rounding to four places.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CELSIUS_FACTOR = "0.555556"   # 5/9 as a six-place decimal
MILLIMETERS_PER_INCH = "25.4"


def _narrow(x: Column) -> Column:
    return x.cast("decimal(20,4)")


def fahrenheit_to_celsius(temp_f: Column) -> Column:
    """(temp_f - 32) * 0.555556, rounded half away from zero to 4 places."""
    exact = (_narrow(temp_f) - F.lit(32)) * F.lit(CELSIUS_FACTOR).cast("decimal(6,6)")
    return F.round(exact, 4).cast("decimal(35,4)")


def inch_to_millimeter(inch: Column) -> Column:
    """inch * 25.4, rounded half away from zero to 4 places."""
    exact = _narrow(inch) * F.lit(MILLIMETERS_PER_INCH).cast("decimal(3,1)")
    return F.round(exact, 4).cast("decimal(35,4)")


# SQL bodies of the same conversions, registered as session functions so that
# SQL users call them by name.
CONVERSION_FUNCTION_SQL = {
    "fahrenheit_to_celsius": (
        "CREATE OR REPLACE TEMPORARY FUNCTION fahrenheit_to_celsius(temp_f DECIMAL(35,4)) "
        "RETURNS DECIMAL(35,4) RETURN CAST(ROUND((CAST(temp_f AS DECIMAL(20,4)) - 32) "
        "* CAST(0.555556 AS DECIMAL(6,6)), 4) AS DECIMAL(35,4))"),
    "inch_to_millimeter": (
        "CREATE OR REPLACE TEMPORARY FUNCTION inch_to_millimeter(inch DECIMAL(35,4)) "
        "RETURNS DECIMAL(35,4) RETURN CAST(ROUND(CAST(inch AS DECIMAL(20,4)) "
        "* CAST(25.4 AS DECIMAL(3,1)), 4) AS DECIMAL(35,4))"),
}


def register_conversion_functions(spark: SparkSession) -> list[str]:
    """Register both conversions as SQL functions of the session."""
    for statement in CONVERSION_FUNCTION_SQL.values():
        spark.sql(statement)
    return list(CONVERSION_FUNCTION_SQL)
