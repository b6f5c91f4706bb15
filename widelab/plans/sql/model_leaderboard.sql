-- Metrics row per model with the macro one-vs-rest AUC, best macro-F1 first.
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
dec AS (SELECT class, CAST(row_number() OVER (ORDER BY class) AS INTEGER) AS i FROM declared),
nulls AS (SELECT model, bool_or(probs IS NULL) AS has_null FROM p GROUP BY model),
s AS (SELECT p.model, d.class, p.probs[d.i] AS score, (p.label = d.class) AS pos
      FROM p CROSS JOIN dec d WHERE p.probs IS NOT NULL),
rk AS (SELECT model, class, pos,
              rank() OVER (PARTITION BY model, class ORDER BY score)
              + (count(*) OVER (PARTITION BY model, class, score) - 1) / 2.0 AS ar
       FROM s),
agg AS (SELECT model, class, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn,
               sum(ar) FILTER (WHERE pos) AS rs
        FROM rk GROUP BY model, class),
auc AS (SELECT m.model, d.class,
               CASE WHEN NOT n.has_null AND a.np > 0 AND a.nn > 0
                    THEN (a.rs - a.np * (a.np + 1) / 2.0) / (a.np * a.nn) END AS auc
        FROM (SELECT DISTINCT model FROM p) m CROSS JOIN dec d
        JOIN nulls n ON n.model = m.model
        LEFT JOIN agg a ON a.model = m.model AND a.class = d.class)
SELECT m.*, a.roc_auc_ovr_macro
FROM metrics m JOIN (SELECT model, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS roc_auc_ovr_macro
                     FROM auc GROUP BY model) a USING (model)
ORDER BY macro_f1 DESC, model
