"""Survival rates, fertility rates, sex ratios and a simple population projection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.population.sheets import (
    AGE_STEP,
    AGES,
    deduplicate_sheet_rows,
    value_from_sheet,
    age_group_population,
    total_population,
)

MATERNAL_AGE_GROUPS = (20, 25, 30, 35)


def compute_survival_rates(sheets: DataFrame, year: int = 2000) -> DataFrame:
    """Compute cohort sizes in `year` and five years later, and their ratio, by area, sex and age group."""

    def cells_for_year(target_year: int) -> Column:
        # Wrap in a struct to distinguish a row with null cells from a missing row.
        return F.first(
            F.when(F.col("ref_year") == target_year, F.struct("cells")),
            ignorenulls=True,
        )

    end_year = year + AGE_STEP
    return (
        deduplicate_sheet_rows(
            sheets.filter(F.col("ref_year").isin(year, end_year)), "male", "female"
        )
        .groupBy("area_code", "sheet")
        .agg(
            cells_for_year(year).alias("before"),
            cells_for_year(end_year).alias("after"),
        )
        .dropna()
        .select("*", F.explode(F.lit(list(AGES[:-1]))).alias("age_from"))
        .select(
            "area_code",
            "sheet",
            "age_from",
            age_group_population(F.col("age_from"), "before.cells").alias(
                "people_before"
            ),
            age_group_population(F.col("age_from") + AGE_STEP, "after.cells").alias(
                "people_after"
            ),
        )
        .withColumn("survival_rate", F.try_divide("people_after", "people_before"))
    )


def compute_fertility_rates(sheets: DataFrame) -> DataFrame:
    """Compute children under five per woman aged 20-39, by age group and pooled, plus the area's median pooled rate."""
    women_by_age = {
        age: value_from_sheet("female", age_group_population(age))
        for age in MATERNAL_AGE_GROUPS
    }
    births = value_from_sheet("both", age_group_population(0))
    total_women = sum(F.coalesce(women, F.lit(0.0)) for women in women_by_age.values())
    return (
        deduplicate_sheet_rows(sheets, "both", "female")
        .groupBy("area_code", "ref_year")
        .agg(
            births.alias("births"),
            *(
                F.try_divide(births, women).alias(f"rate_{age}")
                for age, women in women_by_age.items()
            ),
            F.try_divide(births, total_women).alias("pooled_rate"),
        )
        .withColumn(
            "median_rate", F.median("pooled_rate").over(Window.partitionBy("area_code"))
        )
    )


def compute_sex_ratios(sheets: DataFrame) -> DataFrame:
    """Return the number of boys and girls under five, and their ratio, for each area and year in either sheet."""
    return (
        deduplicate_sheet_rows(sheets, "male", "female")
        .groupBy("area_code", "ref_year")
        .agg(
            value_from_sheet("male", age_group_population(0)).alias("boys"),
            value_from_sheet("female", age_group_population(0)).alias("girls"),
        )
        .withColumn("sex_ratio", F.try_divide("boys", "girls"))
    )


def project_population(
    sheets: DataFrame,
    first_year: int = 1950,
    start_year: int = 2005,
    years: int = 100,
    factor: float = 0.99,
) -> DataFrame:
    """Return each area's historical totals since `first_year` and a projection scaled by `factor` every five years.

    The projection begins in `start_year`, using the area's latest total as of that year as the baseline.
    """
    totals_df = deduplicate_sheet_rows(sheets, "both").select(
        "area_code",
        "ref_year",
        F.coalesce(total_population(), F.lit(0.0)).alias("people"),
    )
    history_df = totals_df.filter(F.col("ref_year") >= first_year).select(
        "area_code",
        F.lit("history").alias("kind"),
        "ref_year",
        F.lit(None).cast("int").alias("base_year"),
        "people",
    )
    projection_df = (
        totals_df.filter(F.col("ref_year") <= start_year)
        .groupBy("area_code")
        .agg(
            F.max("ref_year").alias("base_year"),
            F.max_by("people", "ref_year").alias("base"),
        )
        .select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(years // AGE_STEP))).alias("step")
        )
        .select(
            "area_code",
            F.lit("projection").alias("kind"),
            (start_year + AGE_STEP * F.col("step")).alias("ref_year"),
            "base_year",
            (F.col("base") * F.pow(factor, "step")).alias("people"),
        )
    )
    return history_df.unionByName(projection_df)
