-- uses: dated_claims
SELECT *, loss::DOUBLE / pairs AS avg_bill
FROM (
    SELECT
        node_id, service_year,
        count(DISTINCT record_id) AS services,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM dated_claims
    JOIN (
        SELECT DISTINCT record_id, unnest(path) AS node_id FROM record_services JOIN service_tree USING (service_id)
    ) USING (record_id)
    WHERE node_id IS NOT NULL AND service_year IS NOT NULL
    GROUP BY ALL
)
