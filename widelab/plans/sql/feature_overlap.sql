-- In how many of the three marker tables (L2 top 15 per class, L1 non-zero, forest top 30) each gene appears.
WITH l2 AS (SELECT DISTINCT class_code, gene, weight FROM feature_weights
            WHERE model = 'logreg_l2' AND class_code IS NOT NULL),
k AS (SELECT count(DISTINCT class_code) AS k, max(class_code) AS second, min(class_code) AS first FROM l2),
scored AS (
  SELECT l2.class_code AS class, l2.gene, l2.weight AS score FROM l2, k WHERE k.k <> 2
  UNION ALL
  SELECT k.second, l2.gene, l2.weight FROM l2, k WHERE k.k = 2 AND l2.class_code = k.second
  UNION ALL
  SELECT k.first, l2.gene, -l2.weight FROM l2, k WHERE k.k = 2 AND l2.class_code = k.second
),
a AS (SELECT DISTINCT gene FROM scored
      QUALIFY row_number() OVER (PARTITION BY class ORDER BY score DESC, gene) <= 15),
b AS (SELECT gene FROM feature_weights WHERE model = 'logreg_l1' GROUP BY gene HAVING max(abs(weight)) > 1e-8),
c AS (SELECT DISTINCT gene FROM (SELECT DISTINCT gene, weight FROM feature_weights WHERE model = 'random_forest')
      QUALIFY row_number() OVER (ORDER BY weight DESC, gene) <= 30),
u AS (SELECT gene FROM a UNION ALL SELECT gene FROM b UNION ALL SELECT gene FROM c)
SELECT gene, CAST(count(*) AS INTEGER) AS n_tables FROM u GROUP BY gene ORDER BY n_tables DESC, gene
