-- How many of three marker lists name each gene: L2 top 15 per class, L1 top 100 by largest
-- absolute weight (above 1e-8), forest top 30.
WITH a AS (SELECT DISTINCT gene FROM (SELECT DISTINCT class_code, gene, weight FROM feature_weights
                                      WHERE model = 'logreg_l2' AND class_code IS NOT NULL)
           QUALIFY row_number() OVER (PARTITION BY class_code ORDER BY weight DESC, gene) <= 15),
b AS (SELECT gene FROM (SELECT gene, max(abs(weight)) AS m FROM feature_weights WHERE model = 'logreg_l1'
                        GROUP BY gene HAVING max(abs(weight)) > 1e-8)
      QUALIFY row_number() OVER (ORDER BY m DESC, gene) <= 100),
c AS (SELECT DISTINCT gene FROM (SELECT DISTINCT gene, weight FROM feature_weights WHERE model = 'random_forest')
      QUALIFY row_number() OVER (ORDER BY weight DESC, gene) <= 30),
u AS (SELECT gene FROM a UNION ALL SELECT gene FROM b UNION ALL SELECT gene FROM c)
SELECT gene, CAST(count(*) AS INTEGER) AS n_tables FROM u GROUP BY gene ORDER BY n_tables DESC, gene
