"""Jobs over temperature readings: Celsius conversion, the mean, and prime reading ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import fahrenheit_to_celsius
from quarry.operators import relational
from quarry.sources.files import read_table


def celsius_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading converted to Celsius; NULL stays NULL."""
    readings = read_table(spark, data_dir, "temperature_readings")
    return readings.select("reading_id", fahrenheit_to_celsius(F.col("fahrenheit")).alias("celsius"))


def prime_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings have a prime reading id, one row ``n``.

    The exact prime test is a column expression, so the count is a filter and a
    partial count per partition with no per-row Python.
    """
    readings = read_table(spark, data_dir, "temperature_readings").select("reading_id")
    return relational.count_where(relational.filter_primes(readings, "reading_id"))


def mean_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius over the non-NULL readings, one row, in a single pass."""
    return relational.global_mean(celsius_readings(spark, data_dir), "celsius", "mean_celsius")


CELSIUS_READINGS_SQL = "SELECT reading_id, (fahrenheit - 32) / CAST(1.8 AS DOUBLE) AS celsius FROM temperature_readings"
MEAN_CELSIUS_SQL = "SELECT avg((fahrenheit - 32) / CAST(1.8 AS DOUBLE)) AS mean_celsius FROM temperature_readings"

PRIME_READING_COUNT_SQL = """
WITH divisors AS (
  SELECT range AS d
  FROM range(2, (SELECT CAST(floor(sqrt(max(reading_id))) AS BIGINT) + 1 FROM temperature_readings))
)
SELECT count(*)::BIGINT AS n FROM temperature_readings t
WHERE t.reading_id >= 2
  AND NOT EXISTS (SELECT 1 FROM divisors WHERE d * d <= t.reading_id AND t.reading_id % d = 0)
"""
