-- uses: rolling_claims
SELECT
    *,
    visits / pairs AS visits_per_pair,
    services / visits AS services_per_visit,
    loss::DOUBLE / services AS loss_per_service
FROM (
    SELECT
        report_month, service_type_id,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        count(DISTINCT (patient_id, clinic_id, service_date)) AS visits,
        count(DISTINCT record_id) AS services,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM rolling_claims
    GROUP BY ALL
)
