-- uses: rolling_claims
WITH bills AS (
    SELECT report_month, service_type_id, patient_id, clinic_id, coalesce(sum(loss), 0)::DECIMAL(28, 2) AS bill
    FROM rolling_claims
    GROUP BY ALL
),
quantiles AS (
    SELECT
        *,
        sorted[(25 * pairs + 99) // 100] AS p25,
        sorted[(50 * pairs + 99) // 100] AS p50,
        sorted[(90 * pairs + 99) // 100] AS p90,
        sorted[(99 * pairs + 99) // 100] AS p99
    FROM (
        SELECT report_month, service_type_id, count(*) AS pairs, list_sort(list(bill)) AS sorted
        FROM bills
        GROUP BY ALL
    )
)
SELECT
    * EXCLUDE (sorted),
    list_sum(sorted)::DOUBLE / pairs AS avg_bill,
    list_sum([least(bill, p99) FOR bill IN sorted])::DOUBLE / pairs AS capped_avg_bill
FROM quantiles
