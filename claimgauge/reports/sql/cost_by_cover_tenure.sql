-- uses: counted_claims, report_calendar
WITH periods AS (
    SELECT patient_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
    FROM cover_periods
    JOIN holdings USING (holding_id)
    WHERE patient_id IS NOT NULL
        AND start_date <= coalesce(end_date, start_date)
        AND accounting_type = 'fronting_risk'
        AND contract_type IN ('fronting_mixed', 'fronting_risk')
        AND NOT exclude_from_all
        AND NOT partnership
),
entries AS (
    SELECT DISTINCT patient_id, start_date AS entered
    FROM periods p
    WHERE NOT EXISTS (
        FROM periods q WHERE q.patient_id = p.patient_id AND p.start_date - 1 BETWEEN q.start_date AND q.end_date
    )
),
covered_days AS (
    SELECT DISTINCT patient_id, day::DATE AS day
    FROM periods
    JOIN generate_series(DATE '2020-01-01', DATE '2023-06-30', INTERVAL 1 DAY) AS days (day)
        ON day BETWEEN start_date AND end_date
),
tenures AS (
    SELECT
        patient_id,
        day,
        CASE
            WHEN day >= max(entered) + INTERVAL 1 YEAR THEN 'renewed'
            WHEN count(*) = 1 THEN 'new'
            ELSE 'returning'
        END AS tenure
    FROM covered_days
    JOIN entries USING (patient_id)
    WHERE entered <= day
    GROUP BY patient_id, day
),
cover AS (
    SELECT report_month, tenure, sum(1 / day(last_day(day))) AS months
    FROM tenures
    JOIN report_calendar ON service_month = date_trunc('month', day)
    GROUP BY ALL
),
costs AS (
    SELECT
        report_month,
        coalesce(t.tenure, 'uncovered') AS tenure,
        count(DISTINCT (c.patient_id, clinic_id)) AS seen,
        sum(loss) AS billed
    FROM counted_claims c
    JOIN report_calendar USING (service_month)
    LEFT JOIN tenures t ON t.patient_id = c.patient_id AND day = service_date
    GROUP BY ALL
)
SELECT
    report_month, tenure,
    coalesce(months, 0) AS insured_months,
    coalesce(seen, 0) AS pairs,
    coalesce(billed, 0)::DECIMAL(28, 2) AS loss,
    loss::DOUBLE / seen AS avg_bill,
    loss::DOUBLE / months AS loss_per_insured_month,
    pairs / months AS pairs_per_insured_month
FROM costs
FULL JOIN cover USING (report_month, tenure)
