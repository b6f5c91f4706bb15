-- The 20 classes with the most labelled primary samples (one per subject).
WITH r AS (
  SELECT row_pos,
         upper(substr(replace(regexp_replace(bcr_patient_barcode, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id,
         replace(upper(type), 'PCSA-', '') AS label
  FROM clinical WHERE type IS NOT NULL
), labels AS (
  SELECT subject_id, label FROM r QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_pos) = 1
), n AS (
  SELECT col_pos, replace(regexp_replace(sample_col, '^\s+|\s+$', '', 'g'), '_', '-') AS t FROM matrix_columns
), typed AS (
  SELECT col_pos, upper(substr(t, 1, 12)) AS subject_id,
         CASE WHEN length(coalesce(split_part(t, '-', 4), '')) >= 2 THEN substr(split_part(t, '-', 4), 1, 2)
              WHEN length(t) >= 15 THEN substr(t, 14, 2) END AS sample_type
  FROM n
), firsts AS (
  SELECT subject_id, col_pos FROM typed WHERE sample_type = '01'
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY col_pos) = 1
), counted AS (
  SELECT l.label, count(*) AS n_samples FROM firsts f JOIN labels l USING (subject_id) GROUP BY l.label
)
SELECT label, n_samples, CAST(row_number() OVER (ORDER BY n_samples DESC, label) AS INTEGER) AS rank
FROM counted QUALIFY rank <= 20
