-- Header columns joined to their subject's label.
WITH r AS (
  SELECT row_pos,
         upper(substr(replace(regexp_replace(bcr_patient_barcode, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id,
         replace(upper(type), 'PCSA-', '') AS label
  FROM clinical WHERE type IS NOT NULL
), labels AS (
  SELECT subject_id, label FROM r QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_pos) = 1
), h AS (
  SELECT col_pos, sample_col,
         upper(substr(replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id
  FROM matrix_columns
)
SELECT h.col_pos, h.sample_col, h.subject_id, l.label FROM h JOIN labels l USING (subject_id)
