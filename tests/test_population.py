import json

import numpy as np
import pytest

from millrace.population import duckdb_sql as sql
from millrace.population import queries
from millrace.population.maps import build_choropleth
from millrace.population.predator_prey import fit_predator_prey
from millrace.population.sheets import write_long_table, read_sheet_files
from millrace.population.trends import unpivot_paired_series
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_rows

SHEETS_SCHEMA = "row_no bigint, sheet string, area_name string, area_code bigint, ref_year int, cells array<string>"
COUNTS_SCHEMA = (
    "row_no bigint, site_id bigint, census_year int, prey bigint, predators bigint"
)
PAIRS_SCHEMA = "area int, year int, hares double, lynxes double"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.cohort_survival_rates, sql.SURVIVAL_RATES),
        (queries.fertility_rates, sql.FERTILITY),
        (queries.newborn_sex_ratio, sql.SEX_RATIOS),
        (queries.population_projection, sql.PROJECTION),
        (queries.population_trend_fit, sql.TREND_LINES),
        (queries.paired_series_model_error, sql.PAIRED_TREND_ERRORS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_sheet_parsing_skips_preamble_and_nulls_invalid_cells(spark, tmp_path):
    lines = [
        "Statistics office",
        "",
        "Row,Area,Code,Year,0 - 4",
        '7,"Isle, The",4,2000,1.5,…, 3 ',
        "8,Again,4,2000,9",
    ]
    (tmp_path / "census.male.csv").write_text("\n".join(lines))
    long_df = write_long_table(
        read_sheet_files(spark, str(tmp_path / "*.csv")), str(tmp_path / "long")
    )
    assert_rows_equal(
        long_df,
        [
            ("male", 4, 2000, age, "Isle, The", {0: 1.5, 10: 3.0}.get(age))
            for age in range(0, 101, 5)
        ],
    )


def test_choropleth_preserves_features_and_adds_indicator(spark, tmp_path):
    geometry = {"type": "Polygon", "coordinates": [[[0, 0.5], [1, 1], [0, 0.5]]]}
    features = [
        {
            "type": "Feature",
            "properties": {"name": name, "iso": 1, "indicator": "old"},
            "geometry": geometry,
        }
        for name in "AB"
    ]
    (tmp_path / "map.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    cells = [(1, 1990, "5"), (2, 1990, "50"), (3, 1990, "-"), (4, 2005, "7")]
    sheets_df = make_df(
        spark,
        [(row_no, "both", "A", 1, year, [cell]) for row_no, year, cell in cells],
        SHEETS_SCHEMA,
    )
    choropleth_df = build_choropleth(
        sheets_df, str(tmp_path / "map.json"), str(tmp_path / "out"), year=1990
    )
    assert_rows_equal(choropleth_df, [("A", 50.0, True, 3), ("B", 0.0, False, 1)])
    written_features = [
        json.loads(line)
        for path in (tmp_path / "out").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert {
        **features[0],
        "properties": {
            "name": "A",
            "iso": 1,
            "indicator": 50,
            "has_data": True,
            "colour_class": 3,
        },
    } in written_features


def test_unpivot_skips_short_and_all_zero_series_and_gives_constant_series_unit_weight(
    spark,
):
    rows = [
        (1, year, 0.1, population)
        for year, population in [(9, 4.0), (1, 1.0), (3, None), (5, 1.0)]
    ]
    rows += [(2, year, 0.0, 0.0) for year in range(3)] + [(3, 0, 1.0, 1.0)]
    unpivoted_df = unpivot_paired_series(
        make_df(spark, rows, PAIRS_SCHEMA), "area", "year", "hares", "lynxes"
    )
    expected_lynxes = [
        (0, 0.25, 1 + 2**0.5),
        (1, 0.25, 1 + 2**0.5),
        (2, 1.0, 1 + 8**0.5),
    ]
    assert_rows_equal(
        unpivoted_df,
        [(1, "hares", t, 0.025, 1.0) for t in range(3)]
        + [(1, "lynxes", *step) for step in expected_lynxes],
    )


def simulate_predator_prey(rates, years):
    """Yield yearly populations by integrating the Lotka-Volterra equations with the midpoint method."""

    def derivative(populations):
        return populations * (
            rates[0] - rates[1] * populations[1],
            rates[3] * populations[0] - rates[2],
        )

    populations = np.array([0.4, 0.2])
    for _ in range(years):
        yield populations.tolist()
        for _ in range(500):
            populations = (
                populations
                + derivative(populations + derivative(populations) / 1000) / 500
            )


def test_predator_prey_fit_recovers_known_rates_despite_gaps_and_corrections(spark):
    true_params = {
        1: ((0.6, 1.5, 0.8, 1.6), 14),
        2: ((0.4, 1.0, 0.5, 1.2), 20),
        3: ((0.5, 1.2, 0.9, 2.0), 14),
    }
    series = {
        site: list(simulate_predator_prey(*params))
        for site, params in true_params.items()
    }
    rows = [
        (1, 3, 5, 5),
        (2, 6, -1, 5),
        (3, 6, 0, None),
        (None, 1, 5, 5),
        (4, 1, 5, 5),
        (4, 2, 6, 6),
    ]
    rows += [
        (site, year, *(round(population * 1e9) for population in populations))
        for site, steps in series.items()
        for year, populations in enumerate(steps)
        if year != 6
    ]
    fits = collect_rows(
        fit_predator_prey(
            make_df(
                spark,
                [(row_no, *row) for row_no, row in enumerate(rows)],
                COUNTS_SCHEMA,
            )
        )
    )
    assert len(fits) == len(true_params)
    for site, steps, *rates, error, _ in fits:
        peak = np.max(series[site])
        assert steps == true_params[site][1] - 3 and error < 5e-3
        assert rates == pytest.approx(
            np.multiply(true_params[site][0], [1, peak, 1, peak]), rel=0.02
        )


def test_constant_series_yields_null_for_unidentifiable_rates(spark):
    counts_df = make_df(
        spark, [(year, 1, year, 2**year, 3) for year in range(5)], COUNTS_SCHEMA
    )
    assert_rows_equal(
        fit_predator_prey(counts_df), [(1, 4, None, None, 0.0, 0.0, None, None)]
    )


def test_fitted_cycle_lengths_match_observed_range(spark, data_root):
    fits = (
        queries.predator_prey_fit(spark, f"{data_root}/sf0.1")
        .where("steps >= 10")
        .dropna(subset="error")
        .toPandas()
    )
    assert len(fits) > 100
    assert (fits[["prey_growth", "predation", "predator_death", "conversion"]] > 0).all(
        axis=1
    ).mean() >= 0.95
    assert fits.cycle_years.between(7, 18).mean() >= 0.9
