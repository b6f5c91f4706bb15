-- Header columns of primary tumours (sample type '01').
WITH n AS (
  SELECT col_pos, sample_col, replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-') AS t
  FROM matrix_columns
), typed AS (
  SELECT col_pos, sample_col,
         CASE WHEN length(coalesce(split_part(t, '-', 4), '')) >= 2 THEN substr(split_part(t, '-', 4), 1, 2)
              WHEN length(t) >= 15 THEN substr(t, 14, 2) END AS sample_type
  FROM n
)
SELECT col_pos, sample_col FROM typed WHERE sample_type = '01'
