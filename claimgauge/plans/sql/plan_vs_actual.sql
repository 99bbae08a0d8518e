-- uses: avg_bill_plan, avg_bill_by_slice
SELECT
    p.* EXCLUDE (planned_loss),
    coalesce(a.rolling_pairs, 0) AS actual_pairs,
    a.rolling_avg_bill AS actual_avg_bill,
    a.rolling_avg_bill / nullif(p.planned_avg_bill, 0) AS actual_to_plan
FROM avg_bill_plan p
LEFT JOIN avg_bill_by_slice a
    ON a.scenario = 'on_time'
    AND a.report_month = p.report_month
    AND a.slice_name = p.slice_name
    AND a.slice_value IS NOT DISTINCT FROM p.slice_value
