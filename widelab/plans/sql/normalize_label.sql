-- Cohort code of every clinical row: type upper-cased with every 'PCSA-' removed.
SELECT row_pos, replace(upper(type), 'PCSA-', '') AS label FROM clinical
