"""Choropleth maps of population indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.functions.numbers import bucket_index
from millrace.operators.joins import lookup_join
from millrace.population.sheets import age_group_population
from millrace.sources.files import read_features, write_features

# Class breaks for the colour scale.
COLOUR_THRESHOLDS = (0, 10, 50, 100, 500, 1000)


def build_choropleth(
    sheets: DataFrame, geojson: str, output: str, year: int = 2005
) -> DataFrame:
    """Join the under-five population for `year` to GeoJSON features by area name and assign colour classes.

    The features are written to `output` with the indicator in their properties. Areas without data default
    to 0. For duplicate area names, the row with the highest `row_no` is used.
    """
    indicators_df = (
        sheets.filter(
            (F.col("sheet") == "both")
            & (F.col("ref_year") == year)
            & F.col("area_code").isNotNull()
        )
        .select("area_name", "row_no", age_group_population(0).alias("people"))
        .dropna()
        .groupBy("area_name")
        .agg(F.max_by("people", "row_no").alias("people"))
    )
    features_df = read_features(sheets.sparkSession, geojson)
    named_features_df = features_df.withColumn(
        "area_name", json.string(F.col("properties")["name"])
    )
    indicator = F.coalesce("people", F.lit(0.0))
    extra_properties = {
        "indicator": indicator,
        "has_data": F.col("people").isNotNull(),
        "colour_class": bucket_index(indicator, COLOUR_THRESHOLDS),
    }
    joined_df = lookup_join(named_features_df, indicators_df, ["area_name"])
    write_features(joined_df, output, extra_properties)
    return joined_df.withColumns(extra_properties).select(
        "area_name", *extra_properties
    )
