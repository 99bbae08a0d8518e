-- uses: monthly_loss_fact, report_calendar
-- Every fact row under each method and report month that counts it.
SELECT
    unnest(
        if(date_diff('month', service_month, finalized_month) <= 1, ['all_data', 'on_time'], ['all_data'])
    ) AS scenario,
    report_month, holding_id, holding_name, holding_size, region, price_category, service_type_id,
    service_type, clinic_title, priority, age_band, patient_id, clinic_id, COLUMNS('^loss'),
    if(service_month = report_month, format('{}-{}', ifnull(patient_id, 0), clinic_id), NULL) AS current_pair_key
FROM monthly_loss_fact
JOIN report_calendar USING (service_month)
