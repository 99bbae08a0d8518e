-- uses: avg_bill_rolling, counted_claims, report_calendar
SELECT
    scenario, report_month, pairs,
    loss AS counted_loss,
    billed_loss,
    avg_bill AS counted_avg_bill,
    billed_loss::DOUBLE / pairs AS billed_avg_bill,
    loss::DOUBLE / nullif(billed_loss, 0) AS bill_ratio
FROM avg_bill_rolling
JOIN (
    SELECT scenario, report_month, sum(loss)::DECIMAL(28, 2) AS billed_loss
    FROM (SELECT *, unnest(if(on_time, ['all_data', 'on_time'], ['all_data'])) AS scenario FROM counted_claims)
    JOIN report_calendar USING (service_month)
    GROUP BY ALL
) USING (scenario, report_month)
