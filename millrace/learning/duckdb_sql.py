"""DuckDB reference queries for the deterministic machine learning jobs."""

VALID_MOLECULES = """
usable AS (
    FROM molecules
    WHERE activity IN (0, 1) AND len(descriptors) = 64 AND len([d FOR d IN descriptors IF d BETWEEN 0 AND 1]) = 64)"""

_SCORES = f"""{VALID_MOLECULES},
scores AS (
    SELECT generate_subscripts(descriptors, 1)::INT AS descriptor, unnest(descriptors) AS score, activity
        FROM usable)"""

DESCRIPTOR_RANKING = f"""WITH {_SCORES},
cells AS (
    SELECT descriptor, least(9, floor(10 * score)) AS bin, activity, count(*) / (SELECT count(*) FROM usable) AS share
    FROM scores GROUP BY descriptor, bin, activity),
terms AS (
    SELECT descriptor, share * ln(share / sum(share) OVER (PARTITION BY descriptor, bin)
        / sum(share) OVER (PARTITION BY descriptor, activity)) AS term
    FROM cells)
SELECT descriptor, sum(term) AS mutual_information,
    row_number() OVER (ORDER BY round(sum(term), 12) DESC, descriptor)::INT AS position, position <= 36 AS selected
FROM terms GROUP BY descriptor"""

THRESHOLD_METRICS = f"""WITH {_SCORES},
ranked AS (
    SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM scores WINDOW ascending AS (PARTITION BY descriptor ORDER BY score)),
counts AS (
    SELECT descriptor, rule, count(*) FILTER (says_one AND activity = 1) AS tp,
        count(*) FILTER (says_one AND activity = 0) AS fp,
        count(*) FILTER (NOT says_one AND activity = 1) AS fn, count(*) FILTER (NOT says_one AND activity = 0) AS tn,
        avg(-ln(if(activity = 1, clipped, 1 - clipped))) AS log_loss, sum(mid_rank * activity) AS rank_sum
    FROM (SELECT *, unnest(['>=0.2', '>0.5']) AS rule, unnest([score >= 0.2, score > 0.5]) AS says_one FROM ranked)
    GROUP BY descriptor, rule)
SELECT descriptor, rule, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, log_loss,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM counts"""

ROC_PR_CURVES = f"""WITH {_SCORES},
points AS (
    SELECT DISTINCT descriptor, dense_rank() OVER descending AS point_no, score AS threshold,
        (sum(activity) OVER descending)::BIGINT AS tp, (sum(1 - activity) OVER descending)::BIGINT AS fp
    FROM scores WINDOW descending AS (PARTITION BY descriptor ORDER BY score DESC)
    UNION SELECT descriptor, 0, NULL, 0, 0 FROM scores)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS recall, fp / nullif(max(fp) OVER model, 0) AS false_positive_rate,
    if(point_no = 0, 1, tp / (tp + fp)) AS precision
FROM points WINDOW model AS (PARTITION BY descriptor)"""

NEAREST_CENTROIDS = """
WITH cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS coordinate
    FROM embeddings WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64),
centroids AS (SELECT label AS nearest_label, axis, avg(coordinate) AS mean FROM cells WHERE label IS NOT NULL
    GROUP BY ALL)
SELECT vec_id, nearest_label, sqrt(sum((coordinate - mean) ** 2)) AS euclidean, sum(abs(coordinate - mean)) AS manhattan
FROM cells JOIN centroids USING (axis) GROUP BY vec_id, nearest_label
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY euclidean, nearest_label) = 1"""
