-- uses: claim_match_counts, report_calendar
WITH runs AS (
    SELECT run_day::DATE AS run_date
    FROM generate_series(DATE '2023-01-15', DATE '2023-07-15', INTERVAL 1 MONTH) AS run_days (run_day)
),
batches AS (
    SELECT
        run_date,
        registry_id,
        list_max([t FOR t IN [received_date::TIMESTAMP, created_at, finished_at] IF t < run_date]) AS final_time
    FROM runs
    JOIN registries ON created_at IS NULL OR created_at < run_date
),
counted AS (
    SELECT
        *,
        unnest(
            if(date_diff('month', service_month, final_time) <= 1, ['all_data', 'on_time'], ['all_data'])
        ) AS scenario
    FROM claim_match_counts
    JOIN batches USING (registry_id)
),
series AS (
    SELECT
        run_date, scenario, report_month,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        sum(loss * region_rows * tier_rows * lab_rows)::DECIMAL(28, 2) AS loss
    FROM counted
    JOIN report_calendar USING (service_month)
    WHERE report_month < date_trunc('month', run_date)
    GROUP BY ALL
)
SELECT s.*, s.loss::DOUBLE / s.pairs AS avg_bill, (s.loss - p.loss)::DECIMAL(28, 2) AS restated_loss
FROM series s
LEFT JOIN series p
    ON p.scenario = s.scenario AND p.report_month = s.report_month AND p.run_date + INTERVAL 1 MONTH = s.run_date
