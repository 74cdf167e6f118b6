import numpy as np
import pytest

from millrace.crashes import duckdb_sql as sql
from millrace.crashes import queries
from millrace.crashes.report import write_chart_counts
from tests.single_machine import reference_kmeans
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_dataset_rows,
    make_df,
    collect_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.crash_map_points, sql.MAP_POINTS),
        (queries.crash_injury_boxplot, sql.INJURY_BOXPLOT_STATS),
        (queries.crash_correlation_matrix, sql.CORRELATIONS),
        (queries.crash_site_tour_legs, sql.TOUR_LEGS),
        (queries.crash_site_tour_length, sql.TOUR_LENGTHS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_only_weather_strictly_below_two_percent_is_grouped_as_other(spark, tmp_path):
    weather = ["CLEAR"] * 94 + [""] * 2 + ["FOG"] + ["Other"] * 3 + [None]
    schema = "weather_condition string, crash_hour int, crash_day_of_week int"
    charts_df = write_chart_counts(
        make_df(spark, [(label, 24, None) for label in weather], schema),
        str(tmp_path / "charts"),
    )
    assert_rows_equal(
        charts_df.filter("chart = 'weather_folded'").drop("chart"),
        [("CLEAR", 94, 94.0), ("", 2, 2.0), ("Other", 4, 4.0)],
    )
    assert_rows_equal(
        charts_df.filter("chart IN ('hour', 'weekday')").drop("chart"),
        [(str(hour), 0, None) for hour in range(24)],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    crashes = read_dataset_rows(data_dir, "crashes")
    profile = collect_rows(queries.crash_column_profile_approx(spark, data_dir))
    assert [name for name, *_ in profile] == list(crashes[0])
    for name, non_null_count, estimate in profile:
        values = [crash[name] for crash in crashes]
        assert non_null_count == len(values) - values.count(None)
        assert abs(estimate - len(set(values))) <= max(1, 0.05 * len(set(values)))


def test_location_clusters_match_reference_kmeans(spark, data_dir):
    points = np.array(
        [
            row[1:]
            for row in sorted({row[:3] for row in run_sql(sql.MAP_POINTS, data_dir)[1]})
        ]
    )
    centroids, assignments = reference_kmeans(points, 100, 100)
    expected = [
        (index, *centroid, int((assignments == index).sum()))
        for index, centroid in enumerate(centroids.tolist())
    ]
    assert_rows_equal(queries.crash_location_kmeans(spark, data_dir), expected)


def test_optimized_tours_visit_every_site_and_do_not_exceed_chronological_length(
    spark, data_dir
):
    chronological_tours = {
        row[:2]: row[2:] for row in run_sql(sql.TOUR_LENGTHS, data_dir)[1]
    }
    tours = collect_rows(queries.crash_site_tour_search(spark, data_dir))
    assert len(tours) == len(chronological_tours)
    for beat, month, stop_count, route, length in tours:
        assert stop_count == len(set(route)) == chronological_tours[beat, month][0]
        assert route[0] == min(route)
        assert length <= chronological_tours[beat, month][1] + 1e-9
