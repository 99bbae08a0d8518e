-- uses: rolling_on_time
WITH ranked AS (
    SELECT
        *,
        loss::DOUBLE / pairs AS avg_bill,
        row_number() OVER (
            PARTITION BY report_month, region, price_category ORDER BY loss::DOUBLE / pairs DESC, clinic_id
        )::INT AS place
    FROM (
        SELECT
            report_month, region, price_category, clinic_id,
            count(DISTINCT [patient_id]) AS pairs,
            coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
        FROM rolling_on_time
        WHERE clinic_id IS NOT NULL
        GROUP BY ALL
    )
    WHERE pairs >= 5
)
SELECT
    n.report_month, n.region, n.price_category, n.clinic_id, n.place, e.place AS previous_place,
    n.pairs, n.loss, n.avg_bill
FROM ranked n
LEFT JOIN ranked e
    ON e.report_month + INTERVAL 1 MONTH = n.report_month
    AND (e.region, e.price_category, e.clinic_id) IS NOT DISTINCT FROM (n.region, n.price_category, n.clinic_id)
WHERE n.place <= 10
