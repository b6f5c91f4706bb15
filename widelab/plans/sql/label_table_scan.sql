-- One labelled record per subject: the smallest row_pos among records with a type.
WITH r AS (
  SELECT row_pos,
         upper(substr(replace(regexp_replace(bcr_patient_barcode, '^\s+|\s+$', '', 'g'), '_', '-'), 1, 12)) AS subject_id,
         replace(upper(type), 'PCSA-', '') AS label,
         gender, age_at_diagnosis, vital_status, os_days, os_event
  FROM clinical WHERE type IS NOT NULL
)
SELECT row_pos, subject_id, label, gender, age_at_diagnosis, vital_status, os_days, os_event
FROM r QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_pos) = 1
