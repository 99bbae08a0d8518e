-- uses: dated_claims
WITH taken AS (
    SELECT * FROM dated_claims WHERE service_date BETWEEN '2020-01-01' AND '2023-06-30' AND clinic_id IS NOT NULL
),
bills AS (
    SELECT
        m.clinic_id, m.service_month,
        coalesce(sum(loss) FILTER (c.service_month = m.service_month), 0)::DOUBLE
            / count(DISTINCT [patient_id]) FILTER (c.service_month = m.service_month) AS avg_bill,
        coalesce(sum(loss), 0)::DOUBLE / count(DISTINCT [patient_id]) AS ytd_avg_bill
    FROM (SELECT DISTINCT clinic_id, service_year, service_month FROM taken) m
    JOIN taken c
        ON c.clinic_id = m.clinic_id AND c.service_year = m.service_year AND c.service_month <= m.service_month
    GROUP BY ALL
)
SELECT
    b.*,
    b.avg_bill / nullif(m.avg_bill, 0) AS month_ratio,
    b.avg_bill / nullif(y.avg_bill, 0) AS year_ratio,
    b.ytd_avg_bill / nullif(y.ytd_avg_bill, 0) AS ytd_ratio
FROM bills b
LEFT JOIN bills m ON m.clinic_id = b.clinic_id AND m.service_month + INTERVAL 1 MONTH = b.service_month
LEFT JOIN bills y ON y.clinic_id = b.clinic_id AND y.service_month + INTERVAL 1 YEAR = b.service_month
