-- Subject id of every header column: trimmed, '_' to '-', first 12 characters, upper-cased.
SELECT col_pos,
       upper(substr(replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id
FROM matrix_columns
