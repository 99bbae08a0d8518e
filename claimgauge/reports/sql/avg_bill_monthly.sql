-- uses: rolling_rows
SELECT *, COLUMNS('^loss(.*)')::DOUBLE / pairs AS "avg_bill\1"
FROM (
    SELECT
        scenario, report_month,
        count(DISTINCT current_pair_key) AS pairs,
        (sum(COLUMNS('^loss')) FILTER (current_pair_key IS NOT NULL))::DECIMAL(28, 2)
    FROM rolling_rows
    GROUP BY ALL
)
