WITH billings AS (
    FROM (SELECT DISTINCT record_id, registry_id, patient_id, clinic_id, service_date, loss FROM claims)
    WHERE COLUMNS(*) IS NOT NULL AND loss > 0
), service_sets AS (
    SELECT record_id, list(DISTINCT service_id ORDER BY service_id) AS services
    FROM record_services
    WHERE service_id IS NOT NULL
    GROUP BY record_id
)
SELECT
    billings.*,
    len(services)::INT AS service_count,
    first(record_id) OVER same_services AS original_record_id,
    first(registry_id) OVER same_services AS original_registry_id,
    first(loss) OVER same_services AS original_loss
FROM billings
JOIN service_sets USING (record_id)
WINDOW same_services AS (
    PARTITION BY patient_id, clinic_id, service_date, services ORDER BY registry_id, record_id, loss
)
QUALIFY record_id <> original_record_id AND registry_id <> original_registry_id
