-- Per-class report of the model with the best macro-F1.
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
declared AS (SELECT DISTINCT upper(code) AS class FROM cohorts WHERE list_contains(presets, '20')),
models AS (SELECT DISTINCT model FROM p),
grid AS (SELECT model, class FROM models CROSS JOIN declared),
lab AS (SELECT model, label AS class, count(*) AS support, count(*) FILTER (WHERE predicted = label) AS tp
        FROM p GROUP BY model, label),
prd AS (SELECT model, predicted AS class, count(*) AS npred FROM p GROUP BY model, predicted),
pc AS (SELECT g.model, g.class, coalesce(lab.support, 0) AS support, coalesce(lab.tp, 0) AS tp,
              coalesce(prd.npred, 0) AS npred
       FROM grid g LEFT JOIN lab USING (model, class) LEFT JOIN prd USING (model, class)),
rates AS (SELECT *, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS precision,
                    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
                    CASE WHEN support + npred > 0 THEN 2.0 * tp / (support + npred) ELSE 0.0 END AS f1_score
          FROM pc),
report AS (
  SELECT model, class, precision, recall, f1_score, CAST(support AS DOUBLE) AS support FROM rates
  UNION ALL
  SELECT model, 'accuracy', sum(tp) / n, sum(tp) / n, sum(tp) / n, sum(tp) / n
  FROM rates JOIN (SELECT model, count(*) AS n FROM p GROUP BY model) t USING (model) GROUP BY model, n
  UNION ALL
  SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(n AS DOUBLE)
  FROM rates JOIN (SELECT model, count(*) AS n FROM p GROUP BY model) t USING (model) GROUP BY model, n
  UNION ALL
  SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
         sum(f1_score * support) / sum(support), CAST(n AS DOUBLE)
  FROM rates JOIN (SELECT model, count(*) AS n FROM p GROUP BY model) t USING (model) GROUP BY model, n),
lab2 AS (SELECT model, label AS class, count(*) AS support, count(*) FILTER (WHERE predicted = label) AS tp
        FROM p GROUP BY model, label),
prd2 AS (SELECT model, predicted AS class, count(*) AS npred FROM p GROUP BY model, predicted),
pc2 AS (SELECT coalesce(lab.model, prd.model) AS model, coalesce(lab.class, prd.class) AS class,
              coalesce(lab.support, 0) AS support, coalesce(lab.tp, 0) AS tp, coalesce(prd.npred, 0) AS npred
       FROM lab2 lab FULL OUTER JOIN prd2 prd ON lab.model = prd.model AND lab.class = prd.class),
r2 AS (SELECT *, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS prec,
                CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS rec,
                CASE WHEN support + npred > 0 THEN 2.0 * tp / (support + npred) ELSE 0.0 END AS f1
      FROM pc2),
metrics AS (
  SELECT model, sum(tp) / sum(support) AS accuracy,
         avg(rec) FILTER (WHERE support > 0) AS balanced_accuracy,
         avg(prec) AS macro_precision, avg(rec) AS macro_recall, avg(f1) AS macro_f1,
         sum(prec * support) / sum(support) AS weighted_precision,
         sum(rec * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1
  FROM r2 GROUP BY model),
best AS (SELECT model FROM metrics ORDER BY macro_f1 DESC, model LIMIT 1)
SELECT report.* FROM report JOIN best USING (model)
