-- uses: corrected_plans, rolling_on_time
WITH planned AS (
    SELECT
        plan_start, report_month, service_type_id, k AS horizon,
        sum(loss) / sum(planned_pairs) AS planned_avg_bill
    FROM corrected_plans
    GROUP BY ALL
),
actual AS (
    SELECT
        report_month, service_type_id,
        coalesce(sum(loss), 0)::DOUBLE / count(DISTINCT (patient_id, clinic_id)) AS actual_avg_bill
    FROM rolling_on_time
    GROUP BY ALL
)
SELECT p.*, actual_avg_bill, planned_avg_bill / nullif(actual_avg_bill, 0) AS plan_to_actual
FROM planned p
LEFT JOIN actual a ON a.report_month = p.report_month AND a.service_type_id IS NOT DISTINCT FROM p.service_type_id
