-- uses: dated_claims
WITH bills AS (
    SELECT
        clinic_id, service_type_id, service_month,
        count(DISTINCT [patient_id]) AS pairs,
        coalesce(sum(loss), 0)::DOUBLE / count(DISTINCT [patient_id]) AS avg_bill
    FROM dated_claims
    WHERE service_date BETWEEN '2020-01-01' AND '2023-06-30' AND clinic_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        b.*,
        count(*)::INT AS history_months,
        avg(h.avg_bill) AS history_mean,
        stddev_samp(h.avg_bill) AS history_sd
    FROM bills b
    JOIN bills h
        ON h.clinic_id = b.clinic_id
        AND h.service_type_id IS NOT DISTINCT FROM b.service_type_id
        AND date_diff('month', h.service_month, b.service_month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, abs(avg_bill - history_mean) > 3 * history_sd AS is_anomaly
FROM compared
WHERE history_months >= 4 AND history_sd > 0.01
