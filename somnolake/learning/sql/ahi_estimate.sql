-- The least-squares plane through the scored studies, from their centred sums of products.
-- inputs: stg_sleep_studies
WITH usable AS (
    FROM stg_sleep_studies
    WHERE status = 'completed' AND odi_score BETWEEN 0 AND 200 AND spo2_nadir BETWEEN 50 AND 100
), sums AS (
    SELECT avg(odi_score) AS x, avg(spo2_nadir) AS z, avg(ahi_score) AS y,
           regr_sxx(ahi_score, odi_score) AS xx, regr_sxx(ahi_score, spo2_nadir) AS zz,
           regr_sxy(odi_score, spo2_nadir) AS xz, regr_sxy(ahi_score, odi_score) AS xy,
           regr_sxy(ahi_score, spo2_nadir) AS zy, xx * zz - xz * xz AS determinant
    FROM usable WHERE ahi_score BETWEEN 0 AND 200
)
SELECT study_id, odi_score, spo2_nadir,
       CASE WHEN determinant > 1e-12 * xx * zz THEN greatest(0, y
           + (odi_score - x) * (zz * xy - xz * zy) / determinant
           + (spo2_nadir - z) * (xx * zy - xz * xy) / determinant) END AS estimated_ahi
FROM usable, sums
WHERE ahi_score IS NULL
