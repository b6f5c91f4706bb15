-- Missing counts per cleaned feature over every cell of the raw matrix.
WITH c AS (
  SELECT regexp_replace(split_part(regexp_replace(gene_id, '^\s+|\s+$', '', 'g'), '|', 1), '\.[0-9]+$', '') AS feature,
         CAST(value AS DOUBLE) AS v
  FROM expression
), agg AS (
  SELECT feature, count(*) AS n_cells,
         count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null,
         count(*) FILTER (WHERE isinf(v)) AS n_inf
  FROM c WHERE feature IS NOT NULL AND feature <> '' AND feature <> '?'
  GROUP BY feature
)
SELECT feature, n_cells, n_null, n_inf, (n_null + n_inf) / n_cells AS missing_fraction
FROM agg ORDER BY missing_fraction DESC, feature
