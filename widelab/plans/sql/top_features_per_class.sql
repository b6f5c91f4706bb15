-- Top 15 signed coefficients per class of the stored L2 model.
WITH w AS (SELECT DISTINCT class_code, gene, weight FROM feature_weights
           WHERE model = 'logreg_l2' AND class_code IS NOT NULL),
k AS (SELECT count(DISTINCT class_code) AS k, max(class_code) AS second, min(class_code) AS first FROM w),
scored AS (
  SELECT w.class_code AS class, w.gene, w.weight AS coef, w.weight AS class_direction_score FROM w, k WHERE k.k <> 2
  UNION ALL
  SELECT k.second, w.gene, w.weight, w.weight FROM w, k WHERE k.k = 2 AND w.class_code = k.second
  UNION ALL
  SELECT k.first, w.gene, w.weight, -w.weight FROM w, k WHERE k.k = 2 AND w.class_code = k.second
)
SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY class_direction_score DESC, gene) AS INTEGER) AS rank,
       gene, coef, class_direction_score, abs(coef) AS abs_coef
FROM scored QUALIFY rank <= 15
