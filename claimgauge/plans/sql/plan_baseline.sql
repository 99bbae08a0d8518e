-- uses: on_time_fact
SELECT *, loss::DOUBLE / pairs AS avg_bill
FROM (
    SELECT
        plan_start, service_type_id, region, holding_size, clinic_id, price_category,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        sum(COLUMNS('^loss'))::DECIMAL(28, 2)
    FROM on_time_fact
    JOIN (VALUES (DATE '2022-01-01'), (DATE '2022-07-01')) AS starts (plan_start)
        ON date_diff('month', service_month, plan_start) BETWEEN 1 AND 12
    GROUP BY ALL
)
