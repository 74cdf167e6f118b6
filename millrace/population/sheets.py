"""Read and clean population workbook sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_decimal
from millrace.operators.ordering import first_per_key
from millrace.sources.files import file_name, read_delimited, materialize_parquet

AGE_STEP = 5
AGES = range(0, 101, AGE_STEP)
SHEET_KEY = ["sheet", "area_code", "ref_year"]


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read sheets exported as `<sheet>.csv` or `<workbook>.<sheet>.csv`.

    Each line contains a row number, area name, area code, year and one cell per age group. Any preamble or
    header lines are returned as rows with a null area code and year.
    """
    age_cols = [f"age_{age}" for age in AGES]
    schema = (
        "row_no bigint, area_name string, area_code bigint, ref_year int, "
        + " string, ".join(age_cols)
        + " string"
    )
    sheet_name = F.regexp_extract(file_name(), r"([^.]*)\.csv$", 1)
    return read_delimited(spark, path, schema, header=False).select(
        "row_no",
        sheet_name.alias("sheet"),
        "area_name",
        "area_code",
        "ref_year",
        F.array(*age_cols).alias("cells"),
    )


def deduplicate_sheet_rows(sheets: DataFrame, *sheet_names: str) -> DataFrame:
    """Keep the first row per sheet, area and year, optionally filtering to `sheet_names`."""
    valid_df = sheets.filter(
        F.col("area_code").isNotNull() & F.col("ref_year").isNotNull()
    )
    return first_per_key(
        valid_df.filter(F.col("sheet").isin(*sheet_names)) if sheet_names else valid_df,
        SHEET_KEY,
        ["row_no"],
    )


def age_group_population(age: int | Column, cells_col: str = "cells") -> Column:
    """Return the population, in thousands, of the age group starting at `age`, or null if missing or unparseable."""
    index = age // AGE_STEP if isinstance(age, int) else (age / AGE_STEP).cast("int")
    return parse_decimal(F.get(cells_col, index), "double")


def total_population() -> Column:
    """Return the exact sum of a row's parseable cells, or null if there are none."""
    parsed_cells = F.transform(
        F.slice("cells", 1, len(AGES)), lambda cell: parse_decimal(cell)
    )
    decimal_type = "decimal(20, 6)"
    return F.aggregate(
        parsed_cells,
        F.lit(None).cast(decimal_type),
        lambda acc, x: F.coalesce(acc + x, acc, x).cast(decimal_type),
    ).cast("double")


def value_from_sheet(sheet_name: str, value: Column) -> Column:
    """Return an aggregate that selects `value` from the group's row for `sheet_name`."""
    return F.max(F.when(F.col("sheet") == sheet_name, value))


def write_long_table(sheets: DataFrame, output: str) -> DataFrame:
    """Write and return one typed row per sheet, area, year and age group."""
    exploded_df = deduplicate_sheet_rows(sheets).select(
        "*", F.explode(F.lit(list(AGES))).alias("age_from")
    )
    population = age_group_population(F.col("age_from")).alias("people")
    return materialize_parquet(
        exploded_df.select(*SHEET_KEY, "age_from", "area_name", population), output
    )
