-- The 30 most important genes of the stored forest.
WITH w AS (SELECT DISTINCT gene, weight FROM feature_weights WHERE model = 'random_forest')
SELECT CAST(row_number() OVER (ORDER BY weight DESC, gene) AS INTEGER) AS rank, gene, weight AS importance
FROM w QUALIFY rank <= 30
