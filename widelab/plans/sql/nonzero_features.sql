-- Genes of the stored L1 model whose largest absolute coefficient exceeds 1e-8.
SELECT gene, max(abs(weight)) AS max_abs_coef FROM feature_weights WHERE model = 'logreg_l1'
GROUP BY gene HAVING max(abs(weight)) > 1e-8 ORDER BY max_abs_coef DESC, gene
