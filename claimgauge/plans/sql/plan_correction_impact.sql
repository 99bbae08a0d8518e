-- uses: avg_bill_plan, corrected_plans
SELECT
    c.plan_start, c.report_month,
    p.planned_loss AS published_loss,
    p.planned_avg_bill AS published_avg_bill,
    c.loss AS corrected_loss,
    c.loss / c.pairs AS corrected_avg_bill,
    published_avg_bill / nullif(corrected_avg_bill, 0) AS bill_ratio
FROM (
    SELECT plan_start, report_month, sum(loss) AS loss, sum(planned_pairs) AS pairs
    FROM corrected_plans
    GROUP BY ALL
) c
JOIN avg_bill_plan p ON p.scenario = strftime(c.plan_start, 'plan_%Y_%m') AND p.report_month = c.report_month
WHERE p.slice_name = 'total'
