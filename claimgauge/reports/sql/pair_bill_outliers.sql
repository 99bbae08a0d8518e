-- uses: dated_claims
WITH bills AS (
    SELECT
        service_year, clinic_id, service_type_id, patient_id,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS bill,
        count(DISTINCT record_id) AS services
    FROM dated_claims
    WHERE service_year IS NOT NULL AND patient_id IS NOT NULL AND clinic_id IS NOT NULL
    GROUP BY ALL
),
sorted_bills AS (
    SELECT service_year, clinic_id, service_type_id, count(*) AS n, list_sort(list(bill)) AS sorted
    FROM bills
    GROUP BY ALL
)
SELECT b.*, n AS group_pairs, sorted[(n + 3) // 4] AS q1, sorted[(3 * n + 3) // 4] AS q3
FROM bills b
JOIN sorted_bills g
    ON g.service_year = b.service_year
    AND g.clinic_id = b.clinic_id
    AND g.service_type_id IS NOT DISTINCT FROM b.service_type_id
WHERE n >= 8 AND 2 * bill > 2 * q3 + 3 * (q3 - q1)
