-- uses: dated_claims
SELECT
    clinic_id, service_year, claim_rows, late_rows, unfinalized_rows,
    late_rows / claim_rows AS late_share,
    late_loss,
    waits[(len(waits) + 1) // 2] AS median_days,
    waits[(9 * len(waits) + 9) // 10] AS p90_days
FROM (
    SELECT
        clinic_id, service_year,
        count(*) AS claim_rows,
        count(finalized_at) FILTER (NOT on_time) AS late_rows,
        count(*) - count(finalized_at) AS unfinalized_rows,
        coalesce(sum(loss) FILTER (finalized_at IS NOT NULL AND NOT on_time), 0)::DECIMAL(28, 2) AS late_loss,
        list_sort(list((finalized_at::DATE - service_date)::INT) FILTER (finalized_at IS NOT NULL)) AS waits
    FROM dated_claims
    WHERE has_registry AND service_date IS NOT NULL
    GROUP BY ALL
)
