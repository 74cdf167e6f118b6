"""DuckDB reference queries for the population jobs."""

from millrace.functions.duckdb_sql import parse_decimal

SHEET_ROWS = f"""
counted AS (
    SELECT sheet, area_code, ref_year, area_name,
        list_transform(cells[:21], lambda cell: {parse_decimal("cell", "DOUBLE")}) AS people
    FROM age_sheets WHERE area_code IS NOT NULL AND ref_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet, area_code, ref_year ORDER BY row_no) = 1),
everyone AS (FROM counted WHERE sheet = 'both'),
men AS (FROM counted WHERE sheet = 'male'),
women AS (FROM counted WHERE sheet = 'female')"""

SURVIVAL_RATES = f"""WITH {SHEET_ROWS},
cohorts AS (
    SELECT area_code, sheet, a.people AS before, b.people AS after, unnest(range(20)) AS step
    FROM counted a JOIN counted b USING (area_code, sheet)
    WHERE sheet IN ('male', 'female') AND a.ref_year = 2000 AND b.ref_year = 2005)
SELECT area_code, sheet, (5 * step)::INT AS age_from, before[step + 1] AS people_before,
    after[step + 2] AS people_after, people_after / nullif(people_before, 0) AS survival_rate
FROM cohorts"""

FERTILITY = f"""WITH {SHEET_ROWS},
rates AS (
    SELECT area_code, ref_year, e.people[1] AS births,
        births / nullif(w.people[5], 0) AS rate_20, births / nullif(w.people[6], 0) AS rate_25,
        births / nullif(w.people[7], 0) AS rate_30, births / nullif(w.people[8], 0) AS rate_35,
        births / nullif(list_sum(w.people[5:8]), 0) AS pooled_rate
    FROM everyone e FULL JOIN women w USING (area_code, ref_year))
SELECT *, median(pooled_rate) OVER (PARTITION BY area_code) AS median_rate FROM rates"""

SEX_RATIOS = f"""WITH {SHEET_ROWS}
SELECT area_code, ref_year, men.people[1] AS boys, women.people[1] AS girls, boys / nullif(girls, 0) AS sex_ratio
FROM men FULL JOIN women USING (area_code, ref_year)"""

PROJECTION = f"""WITH {SHEET_ROWS},
totals AS (SELECT area_code, ref_year, coalesce(list_sum(people), 0) AS total FROM everyone),
bases AS (FROM totals WHERE ref_year <= 2005 QUALIFY ref_year = max(ref_year) OVER (PARTITION BY area_code))
SELECT area_code, 'history' AS kind, ref_year, NULL::INT AS base_year, total AS people FROM totals
    WHERE ref_year >= 1950
UNION ALL
SELECT area_code, 'projection', (2005 + 5 * step)::INT, ref_year, total * 0.99 ** step
FROM (SELECT *, unnest(range(21)) AS step FROM bases)"""

TREND_LINES = f"""WITH {SHEET_ROWS},
totals AS (
    SELECT area_code, sheet, ref_year::BIGINT - 1950 AS x, list_sum(people) AS y FROM counted WHERE y IS NOT NULL),
lines AS (
    SELECT area_code, sheet, count(*) AS points, if(points > 1, regr_slope(y, x), NULL) AS slope,
        if(points > 1, regr_intercept(y, x), NULL) AS intercept
    FROM totals GROUP BY area_code, sheet)
SELECT lines.*, sum((y - slope * x - intercept) ** 2) AS squared_error
FROM lines JOIN totals USING (area_code, sheet) GROUP BY ALL"""

PAIRED_TREND_ERRORS = f"""WITH {SHEET_ROWS},
years AS (
    SELECT area_code, (row_number() OVER (area ORDER BY ref_year) - 1)::INT AS t, men.people[1] AS boys,
        women.people[1] AS girls, max(greatest(boys, girls)) OVER area AS peak
    FROM men JOIN women USING (area_code, ref_year) WHERE boys IS NOT NULL AND girls IS NOT NULL
    WINDOW area AS (PARTITION BY area_code) QUALIFY count(*) OVER area >= 3 AND peak > 0),
points AS (SELECT area_code, unnest(['male', 'female']) AS sheet, t, unnest([boys, girls]) / peak AS observed
    FROM years),
scored AS (
    SELECT *, observed - t * regr_slope(observed, t) OVER series - regr_intercept(observed, t) OVER series AS residual,
        if(min(observed) OVER series = max(observed) OVER series, 1,
            1 + 2 * abs(observed - avg(observed) OVER series) / stddev_pop(observed) OVER series) AS weight
    FROM points WINDOW series AS (PARTITION BY area_code, sheet))
SELECT *, sum(weight * residual ** 2) OVER (PARTITION BY area_code) AS area_error FROM scored"""
