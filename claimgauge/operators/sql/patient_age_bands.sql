SELECT
    patient_id,
    priority,
    floor((DATE '2023-07-15' - birth_date) / 365)::INT AS age_years,
    CASE WHEN age_years >= 49 THEN 2 WHEN age_years >= 18 THEN 1 WHEN age_years < 18 THEN 0 END AS age_band
FROM patients
