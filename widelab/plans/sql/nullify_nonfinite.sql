-- Every cell with NaN and +-inf turned into NULL.
SELECT feature_pos, col_pos,
       CASE WHEN isnan(CAST(value AS DOUBLE)) OR isinf(CAST(value AS DOUBLE)) THEN NULL
            ELSE CAST(value AS DOUBLE) END AS value
FROM expression
