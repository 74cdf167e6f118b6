"""DuckDB reference queries for the crash jobs."""

from itertools import product

from millrace.crashes.report import INJURY_COLUMNS

_GEOLOCATED = r"""
located AS (
    SELECT *, if(regexp_full_match(crash_date, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M'),
        try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p'), NULL) AS crashed_at
    FROM crashes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))"""

_LEGS = f"""{_GEOLOCATED},
sites AS (
    SELECT DISTINCT beat_id, strftime(crashed_at, '%Y-%m') AS crash_month, crashed_at,
        struct_pack(crash_id, north := radians(latitude), east := radians(longitude)) AS here
    FROM located WHERE beat_id IS NOT NULL AND crashed_at IS NOT NULL),
steps AS (
    SELECT *, row_number() OVER tour AS leg, coalesce(lead(here) OVER tour, first(here) OVER tour) AS there
    FROM sites WINDOW tour AS (PARTITION BY beat_id, crash_month ORDER BY crashed_at, here.crash_id)),
legs AS (
    SELECT beat_id, crash_month, leg, here.crash_id AS from_crash_id, there.crash_id AS to_crash_id,
        2 * 6371.009 * asin(sqrt(sin((there.north - here.north) / 2) ** 2
            + cos(here.north) * cos(there.north) * sin((there.east - here.east) / 2) ** 2)) AS distance_km
    FROM steps)"""

MAP_POINTS = f"""WITH {_GEOLOCATED}
SELECT crash_id, longitude, latitude, lighting_condition, first_crash_type, crashed_at FROM located"""

INJURY_BOXPLOT_STATS = """
WITH filled AS (
    SELECT posted_speed_limit, injuries_total AS injuries,
        quantile_cont(injuries_total, [0.25, 0.5, 0.75]) OVER (PARTITION BY posted_speed_limit) AS q
    FROM crashes WHERE posted_speed_limit IS NOT NULL AND injuries_total IS NOT NULL),
fenced AS (SELECT *, injuries BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
    FROM filled)
SELECT posted_speed_limit, count(*) AS crash_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(injuries) FILTER (is_inside) AS whisker_low, max(injuries) FILTER (is_inside) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outliers
FROM fenced GROUP BY ALL"""

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM crashes WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product([*INJURY_COLUMNS, "crash_hour"], repeat=2)
)

TOUR_LEGS = f"WITH {_LEGS} FROM legs"

TOUR_LENGTHS = f"""WITH {_LEGS}
SELECT beat_id, crash_month, count(*) AS stops, sum(distance_km) AS tour_km FROM legs GROUP BY ALL"""
