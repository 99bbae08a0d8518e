WITH periods AS (
    FROM cover_periods WHERE patient_id IS NOT NULL AND start_date <= coalesce(end_date, start_date)
),
uncovered AS (
    SELECT
        record_id, patient_id, holding_id, clinic_id, service_date, loss,
        (SELECT max(end_date) FROM periods p WHERE p.patient_id = c.patient_id AND end_date < service_date)
            AS last_covered,
        (SELECT min(start_date) FROM periods p WHERE p.patient_id = c.patient_id AND start_date > service_date)
            AS next_covered
    FROM claims c
    WHERE patient_id IS NOT NULL AND service_date IS NOT NULL AND NOT EXISTS (
        FROM periods p
        WHERE p.patient_id = c.patient_id AND service_date BETWEEN start_date AND coalesce(end_date, service_date)
    )
)
SELECT
    * EXCLUDE (last_covered, next_covered),
    CASE
        WHEN last_covered IS NULL THEN if(next_covered IS NULL, 'never_covered', 'before_cover')
        ELSE if(next_covered IS NULL, 'after_cover', 'in_gap')
    END AS reason,
    last_covered,
    next_covered
FROM uncovered
