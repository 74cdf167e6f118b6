"""DuckDB reference queries for the card jobs. Standings are computed by brute force over all card pairs."""

from millrace.functions.duckdb_sql import json_array, json_integer, json_string

_STRING_FIELDS = ("id", "name", "set", "type", "cardClass", "rarity", "artist", "text")
_INTEGER_FIELDS = ("cost", "attack", "health")
_FIELDS = ", ".join(
    [f'{json_string("line", name)} AS "{name}"' for name in _STRING_FIELDS]
    + [f'{json_integer("line", name)} AS "{name}"' for name in _INTEGER_FIELDS]
)

VALID_CARDS = f"""
parsed AS (
    SELECT line_no, {_FIELDS}, list_transform({json_array("line", "mechanics")}, lambda m: {json_string("m")}) AS listed
    FROM cards),
kept AS (
    SELECT * EXCLUDE (listed), if(list_count(listed) = len(listed), listed, NULL) AS mechanics,
        coalesce(list_position(['FREE', 'COMMON', 'RARE', 'EPIC', 'LEGENDARY'], rarity), 0) AS rarity_int
    FROM parsed WHERE artist IS NOT NULL AND attack IS NOT NULL AND health IS NOT NULL)"""

COLUMN_PROFILE = f"WITH {VALID_CARDS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count("{name}") AS non_null_rows,
        (SELECT count(*) FROM (SELECT DISTINCT "{name}" FROM kept)) AS unique_values FROM kept"""
    for name in (*_STRING_FIELDS, *_INTEGER_FIELDS, "mechanics")
)

CLASS_RARITY = f"""WITH {VALID_CARDS}
SELECT cardClass AS card_class, count(*) AS card_count, avg(rarity_int) AS average_rarity FROM kept GROUP BY ALL"""

_STANDINGS_CTES = """
duels AS (
    SELECT l.line_no AS left_no, r.line_no AS right_no,
        CASE WHEN l.health <= 0 OR r.health <= 0 THEN 'Right' WHEN l.attack <= 0 AND r.attack <= 0 THEN 'Draw'
            WHEN l.attack <= 0 THEN 'Right' WHEN r.attack <= 0 THEN 'Left'
            WHEN ceil(r.health / l.attack) <= ceil(l.health / r.attack) THEN 'Left' ELSE 'Right' END AS winner
    FROM fighters l JOIN fighters r ON l.card_set = r.card_set AND l.line_no <> r.line_no),
sides(line_no, side, winner) AS (
    SELECT left_no, 'Left', winner FROM duels UNION ALL SELECT right_no, 'Right', winner FROM duels),
records AS (
    SELECT line_no, card_set, count(*) FILTER (side = 'Left' AND winner = side) AS left_wins,
        count(*) FILTER (side = 'Right' AND winner = side) AS right_wins, count(*) FILTER (winner = 'Draw') AS draws,
        count(*) FILTER (winner NOT IN (side, 'Draw')) AS losses
    FROM fighters LEFT JOIN sides USING (line_no) GROUP BY line_no, card_set),
standings AS (
    SELECT *, rank() OVER (PARTITION BY card_set ORDER BY left_wins + right_wins DESC) AS standing FROM records)"""

CATALOGUE_STANDINGS = f"""WITH {VALID_CARDS}, fighters AS (SELECT *, '' AS card_set FROM kept), {_STANDINGS_CTES}
SELECT * EXCLUDE (card_set) FROM standings"""

SET_STANDINGS = f"""WITH {VALID_CARDS},
fighters AS (SELECT *, "set" AS card_set FROM kept WHERE "set" IS NOT NULL), {_STANDINGS_CTES}
FROM standings"""
