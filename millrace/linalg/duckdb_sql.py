"""DuckDB reference queries for the matrix and vector jobs."""

from millrace.learning.duckdb_sql import VALID_MOLECULES

SPARSE_PRODUCT = """
SELECT a.l_partkey AS i, b.l_suppkey AS j, sum(a.l_quantity * b.l_extendedprice) AS value
FROM lineitem a JOIN lineitem b USING (l_orderkey)
WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(a.l_quantity) AND isfinite(b.l_extendedprice) GROUP BY ALL"""

DOT_PRODUCTS = f"""WITH {VALID_MOLECULES},
terms AS (SELECT descriptors, unnest(range(4096)) AS cell FROM (SELECT descriptors FROM usable UNION ALL SELECT NULL))
SELECT (cell // 64 + 1)::INT AS i, (cell % 64 + 1)::INT AS j,
    coalesce(sum(descriptors[cell // 64 + 1] * descriptors[cell % 64 + 1]), 0) AS dot_product
FROM terms GROUP BY cell"""

VECTOR_REDUCTIONS = """
WITH clean AS (
    SELECT vec_id, if(len([e FOR e IN embedding IF isfinite(e)]) = len(embedding), embedding::DOUBLE[], NULL) AS v
    FROM embeddings)
SELECT vec_id, list_sum(v) AS element_sum, list_product(v) AS element_product, list_max(v) AS element_max,
    list_sum(list_transform(v, lambda e, k: e * 1.5 ** (k - 1))) AS polynomial, max(list_max(v)) OVER () AS overall_max
FROM clean"""
