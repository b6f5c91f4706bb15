-- ROC AUC of class MRLC against the rest, per model.
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
declared AS (SELECT DISTINCT upper(code) AS class FROM cohorts WHERE list_contains(presets, '20')),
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
SELECT model, auc FROM auc WHERE class = 'MRLC'
