-- uses: dated_claims
WITH taken AS (
    SELECT *, coalesce(finalized_at::DATE, DATE 'infinity') AS final_day
    FROM dated_claims
    WHERE has_registry AND service_date IS NOT NULL
),
calendar AS (
    SELECT service_type_id, unnest(range(DATE '2020-01-01', DATE '2023-07-15', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT service_type_id FROM taken)
)
SELECT
    d.backlog_date, d.service_type_id,
    count(record_id) AS open_rows,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS open_loss,
    count(DISTINCT registry_id) AS open_registries
FROM calendar d
LEFT JOIN taken c
    ON c.service_type_id IS NOT DISTINCT FROM d.service_type_id
    AND c.service_date <= d.backlog_date
    AND c.final_day > d.backlog_date
GROUP BY ALL
