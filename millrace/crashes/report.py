"""Build the tables for the crash report's charts and map."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.geo import has_valid_coordinates
from millrace.functions.rules import recode
from millrace.functions.times import parse_twelve_hour_timestamp
from millrace.plans.lineage import materialize
from millrace.sources.files import read_by_header, materialize_parquet

CRASH_SCHEMA = (
    "crash_id bigint, crash_date string, crash_hour int, crash_day_of_week int, beat_id bigint, "
    "posted_speed_limit int, weather_condition string, lighting_condition string, first_crash_type string, "
    "injuries_total int, injuries_fatal int, injuries_incapacitating int, injuries_non_incapacitating int, "
    "latitude double, longitude double"
)
INJURY_COLUMNS = (
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
)
OTHER = "Other"


def read_crash_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns of `CRASH_SCHEMA` from CSV files with a header."""
    return read_by_header(spark, path, CRASH_SCHEMA)


def write_chart_counts(
    crashes: DataFrame, output: str, rare_percent: int = 2
) -> DataFrame:
    """Count crashes by weekday, hour and weather in one scan, and write to `output` partitioned by `chart`.

    All 24 hours are included, even those with no crashes. The 'weather_folded' chart groups conditions
    that account for less than `rare_percent` percent of crashes with known weather into 'Other'.
    """
    hour = F.when(F.col("crash_hour").between(0, 23), F.col("crash_hour"))
    columns = {
        "weekday": F.col("crash_day_of_week"),
        "hour": hour,
        "weather": F.col("weather_condition"),
    }
    labels = F.map_from_arrays(
        F.lit(list(columns)),
        F.array(*(column.cast("string") for column in columns.values())),
    )
    counts = materialize(
        crashes.select(F.explode(labels).alias("chart", "label"))
        .dropna()
        .groupBy("chart", "label")
        .count()
    )
    totals = dict(counts.groupBy("chart").sum("count").collect())
    totals["weather_folded"] = totals.get("weather", 0)

    spark = crashes.sparkSession
    is_rare = 100 * F.col("count") < rare_percent * totals["weather_folded"]
    count_dfs = [
        counts,
        counts.filter(F.col("chart") == "weather").select(
            F.lit("weather_folded"),
            F.when(is_rare, OTHER).otherwise(F.col("label")),
            "count",
        ),
        spark.range(24, numPartitions=1).select(
            F.lit("hour"), F.col("id").cast("string"), F.lit(0)
        ),
        spark.range(1, numPartitions=1).select(
            F.lit("weather_folded"), F.lit(OTHER), F.lit(0)
        ),
    ]
    charts = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("chart", "label")
        .agg(F.sum("count").alias("crash_count"))
        .withColumn(
            "percent",
            F.try_divide(100 * F.col("crash_count"), recode(F.col("chart"), totals)),
        )
    )
    return materialize_parquet(charts, output, partition_by="chart")


def filter_geolocated(crashes: DataFrame) -> DataFrame:
    """Filter to crashes with valid coordinates and add the local timestamp `crashed_at` (null if unparseable)."""
    geolocated = crashes.filter(
        has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    )
    return geolocated.withColumn(
        "crashed_at", parse_twelve_hour_timestamp(F.col("crash_date"))
    )


def get_map_points(crashes: DataFrame) -> DataFrame:
    """Return one point per geolocated crash, with the attributes shown on the map."""
    return filter_geolocated(crashes).select(
        "crash_id",
        "longitude",
        "latitude",
        "lighting_condition",
        "first_crash_type",
        "crashed_at",
    )
