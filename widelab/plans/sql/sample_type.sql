-- Two-character sample type: first two characters of the 4th '-' field, else characters 14-15.
WITH n AS (
  SELECT col_pos, replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-') AS t FROM matrix_columns
)
SELECT col_pos,
       CASE WHEN length(coalesce(split_part(t, '-', 4), '')) >= 2 THEN substr(split_part(t, '-', 4), 1, 2)
            WHEN length(t) >= 15 THEN substr(t, 14, 2) END AS sample_type
FROM n
