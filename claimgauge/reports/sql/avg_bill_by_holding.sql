-- uses: rolling_on_time
SELECT
    *,
    loss::DOUBLE / pairs AS avg_bill,
    (sum(loss) OVER peers)::DOUBLE / sum(pairs) OVER peers AS peer_avg_bill,
    avg_bill / nullif(peer_avg_bill, 0) AS peer_ratio
FROM (
    SELECT
        report_month, holding_id, holding_size,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM rolling_on_time
    GROUP BY ALL
)
WINDOW peers AS (
    PARTITION BY report_month, holding_size
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
