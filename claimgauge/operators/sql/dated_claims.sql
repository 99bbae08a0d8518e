-- Every claim with its service month and year, and with its batch's finalization if the batch is known.
SELECT
    c.*,
    date_trunc('month', service_date)::DATE AS service_month,
    year(service_date)::INT AS service_year,
    r.registry_id IS NOT NULL AS has_registry,
    greatest(received_date::TIMESTAMP, created_at, finished_at) AS finalized_at,
    date_trunc('month', finalized_at)::DATE AS finalized_month,
    coalesce(date_diff('month', service_month, finalized_month) <= 1, false) AS on_time
FROM claims c
LEFT JOIN registries r ON r.registry_id = c.registry_id
