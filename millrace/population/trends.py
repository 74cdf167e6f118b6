"""Linear trends for yearly series and weighted model errors for paired series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.plans.shaping import with_columns_no_pushdown
from millrace.population.demography import compute_sex_ratios
from millrace.population.sheets import deduplicate_sheet_rows, total_population

SERIES_KEY = ["area_code", "sheet"]


def with_trend(df: DataFrame, series_keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Add each series' least-squares `slope`, `intercept` and fitted value (`modelled`). Assumes short series."""
    window = Window.partitionBy(*series_keys)
    coefficients = {
        "slope": F.regr_slope(y, x).over(window),
        "intercept": F.regr_intercept(y, x).over(window),
    }
    return df.withColumns(coefficients).withColumn(
        "modelled", F.col("slope") * F.col(x) + F.col("intercept")
    )


def fit_trends(sheets: DataFrame, origin_year: int = 1950) -> DataFrame:
    """Regress total population on years since `origin_year` per area and sheet, and report the squared error."""
    series_df = deduplicate_sheet_rows(sheets).select(
        *SERIES_KEY,
        (F.col("ref_year").cast("double") - origin_year).alias("x"),
        "cells"
    )
    points_df = with_columns_no_pushdown(series_df, y=total_population()).dropna(
        subset="y"
    )
    return (
        with_trend(points_df, SERIES_KEY, "x", "y")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("points"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.sum(F.pow(F.col("y") - F.col("modelled"), 2)).alias("squared_error"),
        )
    )


def deviation_weight(observed: Column, window: WindowSpec) -> Column:
    """Return the weight 1 + 2 * |z-score| over `window`, or 1 if the series is constant."""
    has_variance = F.min(observed).over(window) < F.max(observed).over(window)
    abs_z_score = F.try_divide(
        F.abs(observed - F.avg(observed).over(window)),
        F.stddev_pop(observed).over(window),
    )
    return 1 + 2 * F.when(has_variance, abs_z_score).otherwise(0.0)


def unpivot_paired_series(
    pairs: DataFrame, key: str, time: str, first: str, second: str
) -> DataFrame:
    """Unpivot two series into long format: `key`, `series`, `t`, `observed` and `weight`.

    `t` is a zero-based index over the times where both are non-null. Both series are normalized by their joint
    maximum. Weights increase with distance from the series mean, so peaks and troughs influence a fit most.
    Keys with fewer than three time steps or only zeros are dropped.
    """
    window = Window.partitionBy(key)
    unpivoted_df = (
        pairs.dropna(subset=[first, second])
        .withColumns(
            {
                "t": F.row_number().over(window.orderBy(time)) - 1,
                "length": F.count("*").over(window),
                "peak": F.max(F.greatest(first, second)).over(window),
            }
        )
        .filter((F.col("length") >= 3) & (F.col("peak") > 0))
        .unpivot([key, "t", "peak"], [first, second], "series", "size")
        .select(key, "series", "t", (F.col("size") / F.col("peak")).alias("observed"))
    )
    return unpivoted_df.withColumn(
        "weight", deviation_weight(F.col("observed"), Window.partitionBy(key, "series"))
    )


def youngest_by_sex(sheets: DataFrame) -> DataFrame:
    """Return each area's under-five population as the paired series 'male' and 'female'."""
    pairs_df = compute_sex_ratios(sheets).withColumnsRenamed(
        {"boys": "male", "girls": "female"}
    )
    return unpivot_paired_series(pairs_df, "area_code", "ref_year", "male", "female")


def with_model_errors(fitted_df: DataFrame, key: str) -> DataFrame:
    """Add each row's `residual` and each key's weighted sum of squared residuals as `error`."""
    residual = F.col("observed") - F.col("modelled")
    error = F.sum(F.col("weight") * residual * residual).over(Window.partitionBy(key))
    return fitted_df.withColumns({"residual": residual, "error": error})


def compute_trend_errors(sheets: DataFrame) -> DataFrame:
    """Compute residuals and weighted errors of linear trends in each area's under-five population by sex."""
    fitted_df = with_trend(
        youngest_by_sex(sheets), ["area_code", "series"], "t", "observed"
    )
    scored_df = with_model_errors(fitted_df, "area_code").withColumnsRenamed(
        {"series": "sheet", "error": "area_error"}
    )
    return scored_df.select(
        *SERIES_KEY, "t", "observed", "residual", "weight", "area_error"
    )
