-- Matrix rows with a usable cleaned name (not NULL, not empty, not '?').
WITH c AS (
  SELECT DISTINCT feature_pos,
         regexp_replace(split_part(regexp_replace(gene_id, '^\s+|\s+$', '', 'g'), '|', 1), '\.[0-9]+$', '') AS feature
  FROM expression
)
SELECT feature_pos, feature FROM c WHERE feature IS NOT NULL AND feature <> '' AND feature <> '?'
