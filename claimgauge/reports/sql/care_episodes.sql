WITH days AS (
    SELECT
        patient_id, service_date,
        coalesce(service_date - lag(service_date) OVER in_order > 30, true) AS opens_episode
    FROM (SELECT DISTINCT patient_id, service_date FROM claims)
    WHERE patient_id IS NOT NULL AND service_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY service_date)
), placed AS (
    SELECT *
    FROM claims
    JOIN (
        SELECT
            patient_id, service_date,
            max(service_date) FILTER (opens_episode) OVER (PARTITION BY patient_id ORDER BY service_date) AS start_date
        FROM days
    ) USING (patient_id, service_date)
), main_clinics AS (
    SELECT DISTINCT ON (patient_id, start_date) patient_id, start_date, clinic_id AS main_clinic_id
    FROM placed
    GROUP BY patient_id, start_date, clinic_id
    ORDER BY coalesce(sum(loss), 0) DESC, clinic_id NULLS LAST
)
SELECT
    patient_id, start_date,
    max(service_date) AS end_date,
    count(DISTINCT record_id) AS services,
    count(DISTINCT [clinic_id]) AS clinic_count,
    count(DISTINCT (clinic_id, service_date)) AS visits,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss,
    main_clinic_id
FROM placed
JOIN main_clinics USING (patient_id, start_date)
GROUP BY ALL
