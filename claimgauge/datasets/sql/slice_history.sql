WITH edits AS (
    FROM (
        SELECT 'patient' AS entity, patient_id AS entity_id, edit_id, edited_at, action, old_priority::TEXT AS value
        FROM patient_edits
        UNION ALL
        SELECT 'holding', holding_id, edit_id, edited_at, action, old_holding_size FROM holding_edits
    )
    WHERE entity_id IS NOT NULL AND edited_at IS NOT NULL
),
given AS (
    SELECT 'patient' AS entity, patient_id AS entity_id, priority::TEXT AS value FROM patients
    UNION ALL
    SELECT 'holding', holding_id, holding_size FROM holdings
),
states AS (
    SELECT entity, entity_id, edited_at::DATE AS until, action IS DISTINCT FROM 'insert' AS present, value
    FROM edits
    QUALIFY row_number() OVER (PARTITION BY entity, entity_id, edited_at::DATE ORDER BY edited_at, edit_id) = 1
    UNION ALL
    SELECT entity, entity_id, DATE 'infinity', true, value FROM given
),
spans AS (
    SELECT
        *,
        lag(until, 1, DATE '-infinity') OVER (PARTITION BY entity, entity_id ORDER BY until) AS since,
        row_number() OVER (PARTITION BY entity, entity_id ORDER BY until)
            - row_number() OVER (PARTITION BY entity, entity_id, present, value ORDER BY until) AS island
    FROM states
),
versions AS (
    SELECT entity, entity_id, value, min(since) AS since, max(until) AS until
    FROM spans
    WHERE present
    GROUP BY entity, entity_id, value, island
),
served AS (
    SELECT unnest(['patient', 'holding']) AS entity, unnest([patient_id, holding_id]) AS entity_id, service_date, loss
    FROM claims
)
SELECT
    v.entity, v.entity_id,
    nullif(since, DATE '-infinity') AS valid_from,
    nullif(until, DATE 'infinity') AS valid_until,
    value AS slice_value,
    count(service_date) AS claim_rows,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
FROM versions v
LEFT JOIN served s
    ON s.entity = v.entity AND s.entity_id = v.entity_id AND service_date >= since AND service_date < until
GROUP BY ALL
