-- uses: monthly_loss_fact
WITH cells AS (
    SELECT
        year(service_month)::INT AS service_year,
        service_type_id, region, price_category, age_band, priority, clinic_id,
        count(DISTINCT [patient_id]) AS cases,
        coalesce(sum(loss), 0) AS loss
    FROM monthly_loss_fact
    WHERE clinic_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (sum(loss) OVER peers)::DOUBLE / sum(cases) OVER peers AS peer_bill
    FROM cells
    WINDOW peers AS (
        PARTITION BY service_year, service_type_id, region, price_category, age_band, priority
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT *, if(expected_loss > 0, loss::DOUBLE / expected_loss, NULL) AS cost_index
FROM (
    SELECT
        service_year, clinic_id,
        sum(cases)::BIGINT AS cases,
        sum(loss)::DECIMAL(28, 2) AS loss,
        sum(cases * peer_bill) AS expected_loss
    FROM compared
    WHERE peer_bill IS NOT NULL
    GROUP BY ALL
)
