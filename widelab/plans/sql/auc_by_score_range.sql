-- A positive row's average rank among all rows gives the chance that it beats a random negative one.
WITH ranked AS (
    SELECT model, class_code, label = class_code AS hit,
           rank() OVER (PARTITION BY model, class_code ORDER BY score)
             + (count(*) OVER (PARTITION BY model, class_code, score) - 1) / 2 AS place
    FROM class_scores WHERE score IS NOT NULL AND NOT isnan(score)
), sums AS (
    SELECT model, class_code, count(*) FILTER (hit) AS p, count(*) FILTER (NOT hit) AS q, sum(place) FILTER (hit) AS places
    FROM ranked GROUP BY ALL
)
SELECT g.model, g.class_code, coalesce(p, 0) AS n_positive, coalesce(q, 0) AS n_negative,
       CASE WHEN p > 0 AND q > 0 THEN (places - p * (p + 1.0) / 2) / (p::DOUBLE * q) END AS auc
FROM (SELECT DISTINCT model, class_code FROM class_scores) AS g LEFT JOIN sums USING (model, class_code)
