-- uses: monthly_loss_fact, report_calendar
WITH covered AS (
    SELECT *, date_diff('month', service_month, finalized_month) AS waited, unnest(range(7))::INT AS grace_months
    FROM monthly_loss_fact
    JOIN report_calendar USING (service_month)
)
SELECT * EXCLUDE (all_loss), loss::DOUBLE / pairs AS avg_bill, loss::DOUBLE / nullif(all_loss, 0) AS loss_share
FROM (
    SELECT
        grace_months, report_month,
        count(DISTINCT (patient_id, clinic_id)) FILTER (waited <= grace_months) AS pairs,
        coalesce(sum(loss) FILTER (waited <= grace_months), 0)::DECIMAL(28, 2) AS loss,
        sum(loss) AS all_loss
    FROM covered
    GROUP BY ALL
)
WHERE pairs > 0
