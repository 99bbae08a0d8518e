-- uses: rolling_on_time
WITH clinics AS (
    SELECT report_month, clinic_id, loss / pairs AS b, pairs / sum(pairs) OVER (PARTITION BY report_month) AS w
    FROM (
        SELECT report_month, clinic_id, count(DISTINCT [patient_id]) AS pairs, coalesce(sum(loss), 0)::DOUBLE AS loss
        FROM rolling_on_time
        GROUP BY ALL
    )
),
earlier AS (
    SELECT * REPLACE ((report_month + INTERVAL 1 YEAR)::DATE AS report_month) FROM clinics
)
SELECT
    coalesce(n.report_month, e.report_month) AS report_month,
    sum(n.w * n.b) AS avg_bill,
    sum(e.w * e.b) AS prior_avg_bill,
    coalesce(sum(e.w * (n.b - e.b)), 0) AS rate_effect,
    coalesce(sum((n.w - e.w) * n.b), 0) AS mix_effect,
    coalesce(sum(n.w * n.b) FILTER (e.w IS NULL), 0) AS entry_effect,
    coalesce(sum(-e.w * e.b) FILTER (n.w IS NULL), 0) AS exit_effect
FROM clinics n
FULL JOIN earlier e ON e.report_month = n.report_month AND e.clinic_id IS NOT DISTINCT FROM n.clinic_id
GROUP BY ALL
HAVING count(n.w) > 0 AND count(e.w) > 0
