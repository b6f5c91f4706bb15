-- Every label of the label table with its display name and subject count.
WITH r AS (
  SELECT row_pos,
         upper(substr(replace(regexp_replace(bcr_patient_barcode, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id,
         replace(upper(type), 'PCSA-', '') AS label
  FROM clinical WHERE type IS NOT NULL
), labels AS (
  SELECT subject_id, label FROM r QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_pos) = 1
)
SELECT l.label AS class, coalesce(c.full_name, l.label) AS full_name, count(*) AS n_subjects
FROM labels l LEFT JOIN cohorts c ON c.code = l.label
GROUP BY l.label, c.full_name
ORDER BY class
