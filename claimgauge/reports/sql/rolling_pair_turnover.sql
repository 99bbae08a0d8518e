-- uses: dated_claims, report_calendar
WITH ages AS (
    SELECT report_month, clinic_id, patient_id, date_diff('month', service_month, report_month) AS months_ago
    FROM (SELECT DISTINCT clinic_id, patient_id, service_month FROM dated_claims WHERE service_year >= 2020)
    JOIN (SELECT DISTINCT report_month FROM report_calendar) ON service_month <= report_month
),
states AS (
    SELECT
        report_month, clinic_id, patient_id,
        bool_or(months_ago <= 11) AS is_active,
        bool_or(months_ago BETWEEN 1 AND 12) AS was_active,
        max(months_ago) = 0 AS is_new
    FROM ages
    GROUP BY ALL
)
SELECT
    report_month, clinic_id,
    count(*) FILTER (is_active) AS active_pairs,
    count(*) FILTER (is_new) AS new_pairs,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_pairs,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_pairs
FROM states
WHERE is_active OR was_active
GROUP BY ALL
