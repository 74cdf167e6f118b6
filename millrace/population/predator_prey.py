"""Fit the Lotka-Volterra equations to yearly counts for many sites in parallel.

    d ln(prey) / dt      = prey_growth - predation * predators
    d ln(predators) / dt = conversion * prey - predator_death

Over one year, each species' log growth is linear in the other's mean population. The four rates can therefore be
estimated with two weighted regressions, which need only per-site sums and no ODE simulation.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.ordering import first_per_key
from millrace.population.trends import deviation_weight

_OTHER_SPECIES = {"prey": "predators", "predators": "prey"}
_MIN_STEPS = 3

# A series with variance below this is treated as constant and cannot be used as a predictor.
_MIN_VARIANCE = 1e-12


def _interval_mean_population(population: Column, window: WindowSpec) -> Column:
    """Estimate the mean population since the previous census by the trapezoidal rule with a curvature correction."""
    has_neighbours = (
        F.lead("census_year").over(window) - F.lag("census_year").over(window) == 2
    )
    curvature = F.when(
        has_neighbours,
        F.lead(population).over(window)
        - 2 * population
        + F.lag(population).over(window),
    )
    prev_curvature = F.lag(curvature).over(window)
    mean_curvature = F.coalesce(
        (prev_curvature + curvature) / 2, prev_curvature, curvature, F.lit(0)
    )
    return (F.lag(population).over(window) + population) / 2 - mean_curvature / 12


def _yearly_steps(counts: DataFrame) -> DataFrame:
    """Return each species' start, end and mean population, and a weight, for consecutive years with both present."""
    census_keys = ["site_id", "census_year"]
    valid_df = counts.dropna(subset=census_keys).filter(
        (F.col("prey") > 0) & (F.col("predators") > 0)
    )
    # Deduplication leaves one row per site and year, so window partitions are small.
    deduplicated_df = first_per_key(valid_df, census_keys, [F.desc("row_no")])
    site_window = Window.partitionBy("site_id")
    year_window = site_window.orderBy("census_year")
    max_count = F.max(F.greatest(*_OTHER_SPECIES)).over(site_window)
    return (
        deduplicated_df.withColumns(
            {species: F.col(species) / max_count for species in _OTHER_SPECIES}
        )
        .withColumn("census_year", F.col("census_year").cast("bigint"))
        .withColumns(
            {
                f"{name}_before": F.lag(name).over(year_window)
                for name in ("census_year", *_OTHER_SPECIES)
            }
        )
        .withColumns(
            {
                f"{species}_weight": deviation_weight(F.col(species), site_window)
                for species in _OTHER_SPECIES
            }
        )
        .withColumns(
            {
                f"{species}_mean": _interval_mean_population(
                    F.col(species), year_window
                )
                for species in _OTHER_SPECIES
            }
        )
        .filter(F.col("census_year_before") + 1 == F.col("census_year"))
    )


def _fit_growth_regression(species: str) -> Column:
    """Fit a per-site weighted least-squares `intercept` and `slope` of log growth on the other species' population."""
    weight = F.col(f"{species}_weight")
    site_window = Window.partitionBy("site_id")
    x = F.col(f"{_OTHER_SPECIES[species]}_mean")
    y = F.log(F.col(species) / F.col(f"{species}_before"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(site_window) / F.sum(weight).over(site_window)

    variance = weighted_mean(x * x) - weighted_mean(x) ** 2
    slope = F.when(
        variance > _MIN_VARIANCE,
        (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / variance,
    )
    return F.struct(
        (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
        slope.alias("slope"),
    )


def _squared_error(species: str) -> Column:
    fit = F.col(f"{species}_line")
    predicted = F.col(f"{species}_before") * F.exp(
        fit.intercept + fit.slope * F.col(f"{_OTHER_SPECIES[species]}_mean")
    )
    return F.col(f"{species}_weight") * (predicted - F.col(species)) ** 2


def fit_predator_prey(counts: DataFrame) -> DataFrame:
    """Fit the four yearly rates for each site, with counts normalized by the site's maximum.

    `counts` has `site_id`, `census_year`, `prey` and `predators`. Rows without both species are dropped, and the rest
    are deduplicated by site and year, keeping the highest `row_no`. A site needs at least three year-to-year `steps`.
    `error` is the sum of squared errors over those steps, weighted towards peaks and troughs, and `cycle_years` is the
    period of small oscillations. Rates that cannot be estimated because a series is constant are null.
    """
    fitted_df = _yearly_steps(counts).withColumns(
        {
            f"{species}_line": _fit_growth_regression(species)
            for species in _OTHER_SPECIES
        }
    )
    rates_df = fitted_df.groupBy("site_id").agg(
        F.count("*").alias("steps"),
        F.first("prey_line.intercept").alias("prey_growth"),
        (-F.first("prey_line.slope")).alias("predation"),
        (-F.first("predators_line.intercept")).alias("predator_death"),
        F.first("predators_line.slope").alias("conversion"),
        F.sum(sum(map(_squared_error, _OTHER_SPECIES))).alias("error"),
    )
    growth_rate = F.col("prey_growth")
    death_rate = F.col("predator_death")
    cycle_years = F.when(
        (growth_rate > 0) & (death_rate > 0),
        2 * math.pi / F.sqrt(growth_rate * death_rate),
    )
    return rates_df.filter(F.col("steps") >= _MIN_STEPS).withColumn(
        "cycle_years", cycle_years
    )
