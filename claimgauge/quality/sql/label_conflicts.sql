WITH mentions (entity, entity_id, label, service_date) AS (
    SELECT 'holding', holding_id, holding_name, service_date FROM claims
    UNION ALL SELECT 'clinic', clinic_id, clinic_title, service_date FROM claims
    UNION ALL SELECT 'service_type', service_type_id, service_type, service_date FROM claims
)
SELECT
    *,
    1 = row_number() OVER (
        PARTITION BY entity, entity_id ORDER BY last_date DESC NULLS LAST, claim_rows DESC, label NULLS LAST
    ) AS is_current
FROM (
    SELECT
        entity, entity_id, label,
        count(*) AS claim_rows, min(service_date) AS first_date, max(service_date) AS last_date
    FROM mentions
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY entity, entity_id) > 1
