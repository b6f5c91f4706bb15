-- Cleaned feature name per distinct raw id: trimmed, cut before '|', one trailing '.digits' removed.
SELECT DISTINCT feature_pos, gene_id,
       regexp_replace(split_part(regexp_replace(gene_id, '^\s+|\s+$', '', 'g'), '|', 1), '\.[0-9]+$', '') AS feature
FROM expression
