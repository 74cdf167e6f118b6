"""Plain files with declared schemas. Writers refuse to touch a path that already exists."""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.operators.ordering import number_rows
from millrace.plans.shaping import repartition_small_scan

# Escape quotes by doubling them as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and "" as null unless `nullValue` is set to another string. This sentinel uses
# Unicode noncharacters, which do not occur in real data.
_NULL_SENTINEL = "\ufdd0\ufdd1"

_FEATURE_COLLECTION_SCHEMA = "features array<struct<type: string, id: variant, properties: map<string, variant>, geometry: variant>>"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset for expensive per-row work, repartitioning so that even a single small file uses all cores."""
    return repartition_small_scan(read_dataset(spark, data_dir, name))


def materialize_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, so that later steps do not recompute it."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    separator: str = ",",
    **options: str | bool,
) -> DataFrame:
    """Read delimited files with a header line.

    Quoted separators and line breaks are preserved, an empty field is null and "" is an empty string. Values
    that do not match their type become null. Since a field may span lines, each file is read by one task; pass
    `multiLine=False` if none does, so that Spark can split large files. Pass `lineSep="\\r\\n"` for files
    with CRLF line endings.
    """
    defaults = {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": _NULL_SENTINEL,
    }
    return spark.read.options(**{**_CSV_OPTIONS, **defaults, **options}).csv(
        path, schema, separator
    )


def with_scan_row_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and then by position in the file."""
    order_cols = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    return number_rows(
        scan_df.withColumns(order_cols), [], list(order_cols), output_col
    ).drop(*order_cols)


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    **options: str | bool,
) -> DataFrame:
    """Read the columns of `schema` from delimited files by header name, ignoring case, order and extra columns.

    The first column of `schema` is an ID. If the files lack it, rows are numbered by their position.
    """
    target_schema = StructType.fromDDL(schema)
    types = {field.name.lower(): field.dataType for field in target_schema}
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line and first_line.value.endswith("\r"):
        options = {"lineSep": "\r\n", **options}
    headers = (
        next(csv.reader([first_line.value], delimiter=separator))
        if first_line
        else target_schema.names
    )
    file_schema = StructType(
        [StructField(name, types.get(name.lower(), StringType())) for name in headers]
    )
    df = read_delimited(
        spark, path, file_schema, separator, enforceSchema=False, **options
    )
    if target_schema.names[0].lower() not in map(str.lower, headers):
        df = with_scan_row_numbers(df, target_schema.names[0])
    return df.select(*(F.col(f"`{name}`").alias(name) for name in target_schema.names))


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write delimited files that round-trip through `read_delimited`."""
    df.write.options(**_CSV_OPTIONS).csv(path, sep=separator, header=True, lineSep="\n")


def file_path() -> Column:
    """Return the source file path of a scanned row, without Spark's percent-encoding."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def file_name() -> Column:
    return F.substring_index(file_path(), "/", -1)


def read_whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row with `name` (the file name without its extension) and `text`."""
    file_stem = F.regexp_replace(file_name(), r"\.[^.]*$", "")
    return spark.read.text(path, wholetext=True).select(
        file_stem.alias("name"), F.col("value").alias("text")
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files that each contain one FeatureCollection, returning one row per feature."""
    return spark.read.json(path, _FEATURE_COLLECTION_SCHEMA, multiLine=True).select(
        F.inline("features")
    )


def write_features(
    features_df: DataFrame, path: str, updates: Mapping[str, Column]
) -> None:
    """Write features as newline-delimited GeoJSON, upserting `updates` into their properties."""
    existing = F.coalesce("properties", F.create_map().cast("map<string, variant>"))
    unchanged = F.map_filter(existing, lambda key, _: ~key.isin(*updates))
    updated = F.map_from_arrays(
        F.lit(list(updates)),
        F.array(*(value.cast("variant") for value in updates.values())),
    )
    features_df.select(
        "type", "id", F.map_concat(unchanged, updated).alias("properties"), "geometry"
    ).write.json(path)
