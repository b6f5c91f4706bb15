-- Sample id of every header column: trimmed, '_' to '-', first 15 characters, upper-cased.
SELECT col_pos,
       upper(substr(replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 15)) AS sample_key
FROM matrix_columns
