-- uses: avg_bill_plan, rolling_on_time
WITH actual AS (
    SELECT
        report_month, slice_name, slice_value,
        count(DISTINCT (patient_id, clinic_id, service_type_id, region, holding_size, price_category)) AS pairs,
        sum(loss)::DOUBLE AS loss
    FROM (
        SELECT
            *,
            unnest(['service_type_id', 'region', 'holding_size', 'price_category', 'total']) AS slice_name,
            unnest([service_type_id::TEXT, region::TEXT, holding_size, price_category, 'all']) AS slice_value
        FROM rolling_on_time
    )
    GROUP BY ALL
)
SELECT
    p.* EXCLUDE (planned_loss),
    coalesce(a.pairs, 0) AS actual_pairs,
    a.loss / a.pairs AS actual_avg_bill,
    actual_avg_bill / nullif(p.planned_avg_bill, 0) AS actual_to_plan
FROM avg_bill_plan p
LEFT JOIN actual a
    ON a.report_month = p.report_month
    AND a.slice_name = p.slice_name
    AND a.slice_value IS NOT DISTINCT FROM p.slice_value
