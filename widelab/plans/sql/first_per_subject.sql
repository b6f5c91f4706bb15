-- First primary-tumour header column of each subject.
WITH n AS (
  SELECT col_pos, sample_col, replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-') AS t
  FROM matrix_columns
), typed AS (
  SELECT col_pos, sample_col, upper(substr(t, 1, 12)) AS subject_id,
         CASE WHEN length(coalesce(split_part(t, '-', 4), '')) >= 2 THEN substr(split_part(t, '-', 4), 1, 2)
              WHEN length(t) >= 15 THEN substr(t, 14, 2) END AS sample_type
  FROM n
)
SELECT subject_id, col_pos, sample_col FROM typed WHERE sample_type = '01'
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY col_pos) = 1
