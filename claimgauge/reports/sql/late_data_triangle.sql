-- uses: dated_claims
WITH taken AS (
    SELECT *, greatest(date_diff('month', service_month, finalized_month), 0) AS own_lag
    FROM dated_claims
    WHERE service_date BETWEEN '2020-01-01' AND '2023-06-30' AND finalized_month IS NOT NULL
),
lags AS (
    SELECT service_month, unnest(range(date_diff('month', service_month, DATE '2023-07-01')))::INT AS lag_months
    FROM (SELECT DISTINCT service_month FROM taken)
)
SELECT
    service_month, lag_months,
    coalesce(sum(loss) FILTER (own_lag = lag_months), 0)::DECIMAL(28, 2) AS loss,
    coalesce(sum(loss) FILTER (own_lag <= lag_months), 0)::DECIMAL(28, 2) AS cum_loss,
    count(DISTINCT (patient_id, clinic_id)) FILTER (own_lag <= lag_months) AS cum_pairs,
    cum_loss::DOUBLE / nullif(cum_pairs, 0) AS cum_avg_bill
FROM lags
JOIN taken USING (service_month)
GROUP BY service_month, lag_months
