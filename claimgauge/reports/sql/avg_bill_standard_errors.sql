-- uses: rolling_rows
WITH patient_totals AS (
    SELECT
        scenario, report_month, slice_name, slice_value, patient_id,
        coalesce(sum(loss), 0) AS y, count(DISTINCT [clinic_id]) AS x
    FROM (
        SELECT
            *,
            unnest(
                ['service_type_id', 'region', 'holding_size', 'price_category', 'age_band', 'priority', 'total']
            ) AS slice_name,
            unnest([
                service_type_id::TEXT, region::TEXT, holding_size, price_category, age_band::TEXT, priority::TEXT, 'all'
            ]) AS slice_value
        FROM rolling_rows
    )
    GROUP BY ALL
), influences AS (
    SELECT
        *,
        count(*) OVER cell AS patient_count,
        (sum(x) OVER cell)::BIGINT AS pairs,
        (sum(y) OVER cell)::DOUBLE / pairs AS avg_bill,
        (y::DOUBLE - avg_bill * x) / pairs AS z
    FROM patient_totals
    WINDOW cell AS (PARTITION BY scenario, report_month, slice_name, slice_value)
), both_years AS (
    SELECT
        scenario, report_month, slice_name, slice_value, patient_id,
        max(COLUMNS('^(earlier_)?(patient_count|pairs|avg_bill|z)$'))
    FROM (
        FROM influences
        UNION ALL BY NAME
        SELECT
            scenario, (report_month + INTERVAL 12 MONTH)::DATE AS report_month, slice_name, slice_value, patient_id,
            patient_count AS earlier_patient_count, avg_bill AS earlier_avg_bill, z AS earlier_z
        FROM influences
    )
    GROUP BY ALL
)
SELECT
    scenario, report_month, slice_name, slice_value,
    max(COLUMNS('^(patient_count|pairs|avg_bill)$')),
    if(count(z) > 1, sqrt(sum(z * z)), NULL) AS bill_se,
    max(avg_bill) - max(earlier_avg_bill) AS yearly_change,
    if(count(z) > 1 AND count(earlier_z) > 1, sqrt(sum((ifnull(z, 0) - ifnull(earlier_z, 0)) ** 2)), NULL) AS change_se
FROM both_years
GROUP BY scenario, report_month, slice_name, slice_value
HAVING count(z) > 0
