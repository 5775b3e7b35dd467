-- Every listed clinic that has an id.
SELECT md5(clinic_id) AS clinic_sk, *, true AS is_active FROM clinics WHERE clinic_id IS NOT NULL
