"""DuckDB reference queries for the adjacency jobs."""

_NEIGHBOURS = """
ends(vertex, other) AS (SELECT src, dst FROM graph_edges UNION SELECT dst, src FROM graph_edges),
lists AS (
    SELECT vertex, count(*) FILTER (other <> vertex) AS degree,
        coalesce(list(other ORDER BY other) FILTER (other <> vertex), []) AS neighbours
    FROM ends WHERE vertex IS NOT NULL GROUP BY vertex)"""

ADJACENCY_LISTS = f"WITH {_NEIGHBOURS} FROM lists"

ADJACENCY_PAGES = f"""WITH {_NEIGHBOURS}
SELECT vertex, skipped // 1000 AS page, degree, neighbours[skipped + 1 : skipped + 1000] AS neighbours
FROM (SELECT *, unnest(range(0, greatest(degree, 1), 1000)) AS skipped FROM lists)"""
