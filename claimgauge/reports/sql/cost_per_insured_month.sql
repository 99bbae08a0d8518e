-- uses: avg_bill_by_slice, report_calendar, patient_age_bands
WITH covered_days AS (
    SELECT DISTINCT * FROM (
        SELECT
            patient_id,
            day::DATE AS day,
            unnest(['holding_size', 'age_band', 'priority', 'total']) AS cover_name,
            unnest([holding_size, age_band::TEXT, priority::TEXT, 'all']) AS cover_value
        FROM cover_periods
        JOIN holdings USING (holding_id)
        LEFT JOIN patient_age_bands USING (patient_id)
        JOIN generate_series(DATE '2020-01-01', DATE '2023-06-30', INTERVAL 1 DAY) AS days (day)
            ON day >= start_date AND day <= coalesce(end_date, day)
        WHERE patient_id IS NOT NULL
            AND accounting_type = 'fronting_risk'
            AND contract_type IN ('fronting_mixed', 'fronting_risk')
            AND NOT exclude_from_all
            AND NOT partnership
    )
),
cover AS (
    SELECT report_month, cover_name, cover_value, sum(1 / day(last_day(day))) AS months
    FROM covered_days
    JOIN report_calendar ON service_month = date_trunc('month', day)
    GROUP BY ALL
)
SELECT
    scenario, s.report_month, slice_name, slice_value,
    coalesce(months, 0) AS insured_months,
    rolling_pairs AS pairs, rolling_loss AS loss, rolling_avg_bill AS avg_bill,
    rolling_loss::DOUBLE / months AS loss_per_insured_month,
    rolling_pairs / months AS pairs_per_insured_month
FROM (SELECT *, slice_name IN ('holding_size', 'age_band', 'priority') AS is_own FROM avg_bill_by_slice) s
LEFT JOIN cover c
    ON c.report_month = s.report_month
    AND cover_name = if(is_own, slice_name, 'total')
    AND cover_value IS NOT DISTINCT FROM if(is_own, slice_value, 'all')
