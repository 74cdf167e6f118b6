"""Closed tours through the crash sites of each patrol beat and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.crashes.report import filter_geolocated
from millrace.functions.geo import great_circle_km
from millrace.graphs.routing import find_short_tours
from millrace.operators.ordering import running_sums
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown

TOUR_KEYS = ["beat_id", "crash_month"]


def get_crash_sites(crashes: DataFrame) -> DataFrame:
    """Return deduplicated crashes that have a beat ID, a parseable timestamp and valid coordinates."""
    geolocated = with_columns_no_pushdown(
        filter_geolocated(crashes.dropna(subset="beat_id")),
        crashed_at=F.col("crashed_at"),
    )
    month = F.substring(F.col("crashed_at").cast("date").cast("string"), 1, 7).alias(
        "crash_month"
    )
    valid_crashes = geolocated.dropna(subset="crashed_at")
    return valid_crashes.select(
        "beat_id", month, "crash_id", "crashed_at", "latitude", "longitude"
    ).distinct()


def compute_tour_legs(crashes: DataFrame) -> DataFrame:
    """Compute distances between chronologically consecutive sites per beat and month, including last to first."""
    stops = materialize(
        running_sums(
            get_crash_sites(crashes),
            TOUR_KEYS,
            ["crashed_at", "crash_id"],
            leg=F.lit(1),
        ).select(
            *TOUR_KEYS,
            "leg",
            "leg_overall",
            F.struct("crash_id", "latitude", "longitude").alias("site"),
        )
    )
    inbound_leg = F.when(F.col("leg") == 1, F.col("leg_overall")).otherwise(
        F.col("leg") - 1
    )
    next_stops = stops.select(
        *TOUR_KEYS, inbound_leg.alias("leg"), F.col("site").alias("next_site")
    )
    return stops.join(next_stops, [*TOUR_KEYS, "leg"]).select(
        *TOUR_KEYS,
        "leg",
        F.col("site.crash_id").alias("from_crash_id"),
        F.col("next_site.crash_id").alias("to_crash_id"),
        great_circle_km(F.col("site"), F.col("next_site")).alias("distance_km"),
    )


def compute_tour_lengths(crashes: DataFrame) -> DataFrame:
    """Compute the closed tour length per beat and month, visiting sites in chronological order."""
    return (
        compute_tour_legs(crashes)
        .groupBy(*TOUR_KEYS)
        .agg(F.count("*").alias("stops"), F.sum("distance_km").alias("tour_km"))
    )


def search_tours(crashes: DataFrame) -> DataFrame:
    """Find a tour per beat and month that is at most twice the optimum and no longer than the chronological tour."""
    sites = get_crash_sites(crashes).withColumnsRenamed(
        {"crash_id": "stop_id", "crashed_at": "visited_at"}
    )
    return find_short_tours(sites, TOUR_KEYS)
