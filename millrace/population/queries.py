"""Population jobs that read the `age_sheets` and `wildlife_counts` datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.population.demography import (
    compute_fertility_rates,
    project_population,
    compute_sex_ratios,
    compute_survival_rates,
)
from millrace.population.predator_prey import fit_predator_prey
from millrace.population.trends import fit_trends, compute_trend_errors
from millrace.sources.files import read_dataset


def _read_age_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "age_sheets")


def cohort_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates from 2000 to 2005 by area, sex and age group."""
    return compute_survival_rates(_read_age_sheets(spark, data_dir))


def fertility_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute children under five per woman by area and year."""
    return compute_fertility_rates(_read_age_sheets(spark, data_dir))


def newborn_sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of boys to girls under five by area and year."""
    return compute_sex_ratios(_read_age_sheets(spark, data_dir))


def population_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population totals since 1950 and projections through 2105."""
    return project_population(_read_age_sheets(spark, data_dir))


def population_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear trend per area and sheet."""
    return fit_trends(_read_age_sheets(spark, data_dir))


def paired_series_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals and weighted errors of linear trends in each area's under-five population by sex."""
    return compute_trend_errors(_read_age_sheets(spark, data_dir))


def predator_prey_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit predator-prey rates for each site in `wildlife_counts`."""
    return fit_predator_prey(read_dataset(spark, data_dir, "wildlife_counts"))
