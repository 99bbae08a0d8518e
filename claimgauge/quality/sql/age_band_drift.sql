-- uses: dated_claims, patient_age_bands
SELECT *, loss::DOUBLE / pairs AS avg_bill
FROM (
    SELECT
        service_year,
        (service_date - birth_date >= 18 * 365)::INT + (service_date - birth_date >= 49 * 365)::INT AS band_at_service,
        age_band AS band_at_run,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM dated_claims
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN patient_age_bands USING (patient_id)
    WHERE service_date BETWEEN '2020-01-01' AND '2023-06-30'
    GROUP BY ALL
)
