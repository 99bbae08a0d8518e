-- uses: on_time_fact
-- The true rolling-year plan from every start month of 2021-01 to 2022-07.
WITH horizons AS (
    SELECT first_month::DATE AS plan_start, unnest(range(1, 13))::INT AS k
    FROM generate_series(DATE '2021-01-01', DATE '2022-07-01', INTERVAL 1 MONTH) AS starts (first_month)
),
base_rows AS (
    SELECT
        *,
        (plan_start + to_months(k - 1))::DATE AS report_month,
        date_diff('month', service_month, report_month) <= 11 AS is_kept,
        is_kept::INT + k / 12 * if(service_type_id = 2, 1.20, 1.04) AS weight
    FROM on_time_fact
    JOIN horizons ON date_diff('month', service_month, plan_start) BETWEEN 1 AND 12
)
SELECT
    plan_start, k, report_month, service_type_id, region, holding_size, clinic_id, price_category,
    count(DISTINCT (patient_id, clinic_id)) FILTER (is_kept)
        + any_value(k) / 12 * count(DISTINCT (patient_id, clinic_id)) AS planned_pairs,
    sum(weight * coalesce(COLUMNS('^loss'), 0))
FROM base_rows
GROUP BY ALL
