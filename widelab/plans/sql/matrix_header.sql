-- Header columns with the number of columns sharing their raw text.
SELECT col_pos, sample_col, count(*) OVER (PARTITION BY sample_col) AS n_same FROM matrix_columns
