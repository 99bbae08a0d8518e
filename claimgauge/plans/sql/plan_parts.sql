-- uses: on_time_fact, plan_baseline
-- For each row of the two published plans, what it retains (kept) and its segment's baseline (base).
WITH horizons AS (
    SELECT plan_start, unnest(range(1, 13))::INT AS k
    FROM (SELECT DISTINCT plan_start FROM plan_baseline)
),
base_rows AS (
    SELECT
        *,
        (plan_start + to_months(k - 1))::DATE AS report_month,
        month(service_month) > month(report_month) AS is_kept
    FROM on_time_fact
    JOIN horizons ON date_diff('month', service_month, plan_start) BETWEEN 1 AND 12
),
kept AS (
    SELECT
        plan_start, k, report_month, holding_size, region, price_category, service_type_id, service_type,
        clinic_title, clinic_id,
        count(DISTINCT (patient_id, clinic_id)) FILTER (is_kept) AS pairs,
        coalesce(sum(COLUMNS('^loss')) FILTER (is_kept), 0)::DECIMAL(28, 2)
    FROM base_rows
    GROUP BY ALL
)
SELECT kept.* EXCLUDE (pairs, loss, loss_fr, loss_exp, loss_fr_exp), kept, base
FROM kept
LEFT JOIN plan_baseline base USING (plan_start, service_type_id, region, holding_size, clinic_id, price_category)
