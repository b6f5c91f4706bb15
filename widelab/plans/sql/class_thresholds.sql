WITH kept AS (
    SELECT model, class_code, score, label = class_code AS hit FROM class_scores WHERE score IS NOT NULL AND NOT isnan(score)
), candidates AS (
    SELECT DISTINCT model, class_code, score,
           count(*) OVER at_least AS n_selected, count(*) FILTER (hit) OVER at_least AS n_correct,
           count(*) FILTER (hit) OVER (PARTITION BY model, class_code) AS n_positive
    FROM kept WINDOW at_least AS (PARTITION BY model, class_code ORDER BY score DESC)
), best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY model, class_code
                               ORDER BY n_correct / (n_positive + n_selected) DESC, score DESC) = 1
)
SELECT model, class_code, n_positive, CASE WHEN n_positive > 0 THEN score END AS threshold,
       CASE WHEN n_positive > 0 THEN n_selected END AS n_selected, CASE WHEN n_positive > 0 THEN n_correct END AS n_correct,
       CASE WHEN n_positive > 0 THEN n_correct / n_selected END AS precision,
       CASE WHEN n_positive > 0 THEN n_correct / n_positive END AS recall,
       CASE WHEN n_positive > 0 THEN 2 * n_correct / (n_positive + n_selected) END AS f1
FROM best
