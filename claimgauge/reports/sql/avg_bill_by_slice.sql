-- uses: rolling_rows
SELECT
    scenario, report_month, slice_name, slice_value,
    count(DISTINCT (patient_id, clinic_id)) AS rolling_pairs,
    sum(loss)::DECIMAL(28, 2) AS rolling_loss,
    rolling_loss::DOUBLE / rolling_pairs AS rolling_avg_bill,
    count(DISTINCT current_pair_key) AS monthly_pairs,
    (sum(loss) FILTER (current_pair_key IS NOT NULL))::DECIMAL(28, 2) AS monthly_loss,
    monthly_loss::DOUBLE / monthly_pairs AS monthly_avg_bill
FROM (
    SELECT
        *,
        unnest(
            ['service_type_id', 'region', 'holding_size', 'price_category', 'age_band', 'priority', 'total']
        ) AS slice_name,
        unnest(
            [service_type_id::TEXT, region::TEXT, holding_size, price_category, age_band::TEXT, priority::TEXT, 'all']
        ) AS slice_value
    FROM rolling_rows
)
GROUP BY scenario, report_month, slice_name, slice_value
