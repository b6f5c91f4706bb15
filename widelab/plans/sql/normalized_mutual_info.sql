-- Normalised mutual information (arithmetic mean of entropies, natural logs), per model.
WITH p AS (SELECT DISTINCT model, sample_col, label, predicted, probs FROM predictions),
ct AS (SELECT model, label, predicted, count(*) AS n FROM p GROUP BY model, label, predicted),
tot AS (SELECT model, sum(n) AS n FROM ct GROUP BY model),
la AS (SELECT model, label, sum(n) AS c FROM ct GROUP BY model, label),
pa AS (SELECT model, predicted, sum(n) AS c FROM ct GROUP BY model, predicted),
mi AS (SELECT ct.model, sum(ct.n / t.n * ln(t.n * ct.n / (la.c * pa.c))) AS i
       FROM ct JOIN tot t USING (model) JOIN la USING (model, label) JOIN pa USING (model, predicted)
       GROUP BY ct.model),
hl AS (SELECT la.model, -sum(la.c / t.n * ln(la.c / t.n)) AS h FROM la JOIN tot t USING (model) GROUP BY la.model),
hp AS (SELECT pa.model, -sum(pa.c / t.n * ln(pa.c / t.n)) AS h FROM pa JOIN tot t USING (model) GROUP BY pa.model)
SELECT mi.model,
       CASE WHEN hl.h = 0 AND hp.h = 0 THEN 1.0
            WHEN hl.h = 0 OR hp.h = 0 THEN 0.0
            ELSE mi.i / ((hl.h + hp.h) / 2.0) END AS nmi
FROM mi JOIN hl USING (model) JOIN hp USING (model)
