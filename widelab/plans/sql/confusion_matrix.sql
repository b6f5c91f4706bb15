-- Zero-filled confusion counts over all pairs of declared classes, per model.
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
declared AS (SELECT DISTINCT upper(code) AS class FROM cohorts WHERE list_contains(presets, '20')),
models AS (SELECT DISTINCT model FROM p)
SELECT m.model, t.class AS true_class, q.class AS predicted_class,
       count(p.model) AS count
FROM models m CROSS JOIN declared t CROSS JOIN declared q
LEFT JOIN p ON p.model = m.model AND p.label = t.class AND p.predicted = q.class
GROUP BY m.model, t.class, q.class
