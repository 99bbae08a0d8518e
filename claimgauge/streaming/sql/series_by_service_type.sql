-- uses: rolling_claims
SELECT *, loss::DOUBLE / pairs AS avg_bill
FROM (
    SELECT
        scenario, report_month, service_type_id,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM (SELECT *, unnest(if(on_time, ['all_data', 'on_time'], ['all_data'])) AS scenario FROM rolling_claims)
    WHERE has_registry
    GROUP BY ALL
)
