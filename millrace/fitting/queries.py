"""Entry points that fit curves to descriptor pairs from the `molecules` dataset in a directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.fitting.curves import (
    fit_rational,
    search_linear_grid,
    search_rational_grid,
)
from millrace.learning.molecules import descriptor, filter_valid_molecules
from millrace.plans.lineage import materialize
from millrace.sources.files import read_repartitioned


def _read_points(spark: SparkSession, data_dir: str, *targets: int) -> list[DataFrame]:
    """Return one DataFrame per target descriptor from a single scan, with descriptor 1 as `x` and the target as `y`."""
    molecules = filter_valid_molecules(read_repartitioned(spark, data_dir, "molecules"))
    descriptors = materialize(
        molecules.select(
            *(descriptor(number).alias(f"d{number}") for number in (1, *targets))
        )
    )
    return [descriptors.select("d1", f"d{number}").toDF("x", "y") for number in targets]


def rational_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reciprocal curve to descriptor 2 and a saturation curve to descriptor 3."""
    reciprocal_points, saturation_points = _read_points(spark, data_dir, 2, 3)
    return fit_rational(reciprocal_points, "reciprocal").union(
        fit_rational(saturation_points, "saturation")
    )


def grid_search_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss in every grid cell for a linear model of descriptor 4 and a reciprocal model of descriptor 2."""
    linear_points, reciprocal_points = _read_points(spark, data_dir, 4, 2)
    return search_linear_grid(linear_points).union(
        search_rational_grid(reciprocal_points)
    )
