-- uses: rolling_rows
SELECT *, COLUMNS('^loss(.*)')::DOUBLE / pairs AS "avg_bill\1"
FROM (
    SELECT
        scenario, report_month,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        sum(COLUMNS('^loss'))::DECIMAL(28, 2)
    FROM rolling_rows
    GROUP BY ALL
)
