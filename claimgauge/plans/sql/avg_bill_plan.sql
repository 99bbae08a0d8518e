-- uses: plan_rows
SELECT
    scenario, report_month, slice_name, slice_value,
    sum(planned_pairs) AS planned_pairs,
    sum(loss) AS planned_loss,
    sum(loss) / sum(planned_pairs) AS planned_avg_bill
FROM (
    SELECT
        *,
        unnest(['service_type_id', 'region', 'holding_size', 'price_category', 'total']) AS slice_name,
        unnest([service_type_id::TEXT, region::TEXT, holding_size, price_category, 'all']) AS slice_value
    FROM plan_rows
)
GROUP BY ALL
