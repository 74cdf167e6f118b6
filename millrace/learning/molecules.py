"""Convert assay results into labelled examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.rules import is_true
from millrace.learning.examples import is_held_out, with_class_weights
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.sources.files import read_by_header, materialize_parquet

DESCRIPTORS = 64


def descriptor_headers(width: int = DESCRIPTORS) -> list[str]:
    return [f"D{index}" for index in range(1, width + 1)]


def read_assay_files(
    spark: SparkSession, path: str, width: int = DESCRIPTORS
) -> DataFrame:
    """Read CSV files with the columns activity, D1, D2 and so on, and optionally molecule_id."""
    headers = descriptor_headers(width)
    schema = "molecule_id bigint, activity int" + "".join(
        f", {name} double" for name in headers
    )
    df = read_by_header(spark, path, schema, multiLine=False)
    return df.select("molecule_id", "activity", F.array(*headers).alias("descriptors"))


def descriptor(index: int) -> Column:
    """Return the descriptor at the given 1-based index."""
    return F.get("descriptors", index - 1)


def _with_validity_flag(molecules: DataFrame, width: int) -> DataFrame:
    # array_max treats NaN as the largest value; array_contains returns null if nothing matches and an element is null.
    in_range = (F.array_min("descriptors") >= 0) & (F.array_max("descriptors") <= 1)
    is_complete = (F.array_size("descriptors") == width) & ~F.array_contains(
        "descriptors", -1.0
    )
    return with_columns_no_pushdown(
        molecules,
        is_usable=is_true(F.col("activity").isin(0, 1) & in_range & is_complete),
    )


def filter_valid_molecules(molecules: DataFrame, width: int = DESCRIPTORS) -> DataFrame:
    """Keep molecules with an activity of 0 or 1 and exactly `width` descriptors, all within [0, 1]."""
    return _with_validity_flag(molecules, width).filter("is_usable").drop("is_usable")


def molecule_examples(molecules: DataFrame, width: int = DESCRIPTORS) -> DataFrame:
    """Return the valid molecules in the training schema: `id`, `label` and `features`."""
    valid_molecules = filter_valid_molecules(molecules, width)
    return valid_molecules.select("molecule_id", "activity", "descriptors").toDF(
        "id", "label", "features"
    )


def build_training_table(
    molecules: DataFrame,
    output: str,
    test_share: float = 0.25,
    seed: int = 42,
    width: int = DESCRIPTORS,
) -> DataFrame:
    """Write and return all molecules, partitioned by `data_split`: 'train' (class-weighted), 'test' or 'rejected'."""
    split = (
        F.when(~F.col("is_usable"), "rejected")
        .when(is_held_out(F.col("molecule_id"), test_share, seed), "test")
        .otherwise("train")
    )
    split_df = materialize(
        _with_validity_flag(molecules, width).select(
            *molecules.columns, split.alias("data_split")
        )
    )
    training_label = F.when(F.col("data_split") == "train", F.col("activity"))
    return materialize_parquet(
        with_class_weights(split_df, training_label), output, partition_by="data_split"
    )
