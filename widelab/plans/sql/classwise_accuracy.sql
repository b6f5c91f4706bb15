-- Support, correct count and accuracy per declared class and model (0.0 without support).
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
          FROM pc)
SELECT model, class, support, tp AS correct, CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS class_accuracy FROM rates
