-- uses: dated_claims
SELECT
    service_year,
    CASE grouping(holding_id, company_id) WHEN 0 THEN 'company' WHEN 1 THEN 'holding' ELSE 'total' END AS grain,
    holding_id, company_id,
    sum(loss)::DECIMAL(28, 2) AS gross_loss,
    sum(loss::DECIMAL(28, 2) - loss_fr)::DECIMAL(28, 2) AS deductible_saving,
    sum(loss_fr::DECIMAL(28, 2) - loss_fr_exp)::DECIMAL(28, 2) AS review_saving,
    sum(loss_fr_exp)::DECIMAL(28, 2) AS net_loss,
    count(DISTINCT (patient_id, clinic_id)) AS pairs,
    net_loss::DOUBLE / pairs AS net_avg_bill
FROM dated_claims
WHERE service_year IS NOT NULL AND COLUMNS('^loss') IS NOT NULL
GROUP BY service_year, ROLLUP (holding_id, company_id)
