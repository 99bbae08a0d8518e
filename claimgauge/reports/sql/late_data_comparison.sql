-- uses: avg_bill_by_slice
SELECT
    a.report_month, a.slice_name, a.slice_value,
    a.rolling_pairs AS all_pairs,
    a.rolling_avg_bill AS all_avg_bill,
    coalesce(t.rolling_pairs, 0) AS on_time_pairs,
    t.rolling_avg_bill AS on_time_avg_bill,
    (coalesce(a.rolling_loss, 0) - coalesce(t.rolling_loss, 0))::DECIMAL(28, 2) AS late_loss,
    all_pairs - on_time_pairs AS late_only_pairs,
    all_avg_bill / nullif(on_time_avg_bill, 0) AS bill_ratio
FROM avg_bill_by_slice a
LEFT JOIN avg_bill_by_slice t
    ON t.scenario = 'on_time'
    AND t.report_month = a.report_month
    AND t.slice_name = a.slice_name
    AND t.slice_value IS NOT DISTINCT FROM a.slice_value
WHERE a.scenario = 'all_data'
