-- uses: rolling_all_data
SELECT
    report_month,
    grouping(service_type_id, region, holding_size, price_category, age_band, priority)::INT AS rolled_up,
    service_type_id, region, holding_size, price_category, age_band, priority,
    count(DISTINCT (patient_id, clinic_id)) AS pairs,
    sum(loss)::DECIMAL(28, 2) AS loss,
    sum(loss)::DOUBLE / pairs AS avg_bill
FROM rolling_all_data
GROUP BY report_month, CUBE (service_type_id, region, holding_size, price_category, age_band, priority)
