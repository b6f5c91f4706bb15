-- Predictions of the model with the best macro-F1 (ties: model ascending).
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
declared AS (SELECT DISTINCT upper(code) AS class FROM cohorts WHERE list_contains(presets, '20')),
lab AS (SELECT model, label AS class, count(*) AS support, count(*) FILTER (WHERE predicted = label) AS tp
        FROM p GROUP BY model, label),
prd AS (SELECT model, predicted AS class, count(*) AS npred FROM p GROUP BY model, predicted),
pc AS (SELECT coalesce(lab.model, prd.model) AS model, coalesce(lab.class, prd.class) AS class,
              coalesce(lab.support, 0) AS support, coalesce(lab.tp, 0) AS tp, coalesce(prd.npred, 0) AS npred
       FROM lab FULL OUTER JOIN prd ON lab.model = prd.model AND lab.class = prd.class),
r AS (SELECT *, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS prec,
                CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS rec,
                CASE WHEN support + npred > 0 THEN 2.0 * tp / (support + npred) ELSE 0.0 END AS f1
      FROM pc),
metrics AS (
  SELECT model, sum(tp) / sum(support) AS accuracy,
         avg(rec) FILTER (WHERE support > 0) AS balanced_accuracy,
         avg(prec) AS macro_precision, avg(rec) AS macro_recall, avg(f1) AS macro_f1,
         sum(prec * support) / sum(support) AS weighted_precision,
         sum(rec * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1
  FROM r GROUP BY model),
best AS (SELECT model FROM metrics ORDER BY macro_f1 DESC, model LIMIT 1)
SELECT DISTINCT p.model, p.sample_col, p.label, p.predicted FROM p JOIN best USING (model)
