-- Adjusted Rand index between labels and predictions, per model.
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
ct AS (SELECT model, label, predicted, count(*) AS n FROM p GROUP BY model, label, predicted),
s AS (SELECT model, sum(n * (n - 1) / 2.0) AS s, sum(n) AS n FROM ct GROUP BY model),
a AS (SELECT model, sum(c * (c - 1) / 2.0) AS a, count(*) AS ka
      FROM (SELECT model, label, sum(n) AS c FROM ct GROUP BY model, label) GROUP BY model),
b AS (SELECT model, sum(c * (c - 1) / 2.0) AS b, count(*) AS kb
      FROM (SELECT model, predicted, sum(n) AS c FROM ct GROUP BY model, predicted) GROUP BY model),
e AS (SELECT s.model, s.s, a.a, b.b, a.ka, b.kb, a.a * b.b / (s.n * (s.n - 1) / 2.0) AS e
      FROM s JOIN a USING (model) JOIN b USING (model))
SELECT model, CASE WHEN ka = 1 AND kb = 1 THEN 1.0 ELSE (s - e) / ((a + b) / 2.0 - e) END AS ari FROM e
