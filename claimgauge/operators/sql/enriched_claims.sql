-- uses: counted_claims, resolved_regions, resolved_categories, records_in_subtree, patient_age_bands
SELECT
    c.record_id, holding_id, holding_name, c.patient_id, c.clinic_id,
    if(c.service_type_id = 1 AND links > 0, 'Лаборатория', c.service_type) AS service_type,
    clinic_title, service_month, finalized_month,
    if(c.service_type_id = 1 AND links > 0, 0, c.service_type_id) AS service_type_id,
    region, holding_size, price_category, age_band, priority, region_source, region_rows, tier_rows,
    coalesce(links, 0) AS lab_links,
    (COLUMNS('^loss') * region_rows * coalesce(links, 1))::DECIMAL(28, 2)
FROM counted_claims c
JOIN (SELECT *, count(*) AS region_rows FROM resolved_regions GROUP BY ALL) r
    ON (r.program_region, r.clinic_id, r.patient_id, r.company_id)
    IS NOT DISTINCT FROM (c.program_region, c.clinic_id, c.patient_id, c.company_id)
JOIN (SELECT *, count(*) OVER (PARTITION BY clinic_id, pricelist_id) AS tier_rows FROM resolved_categories) t
    ON (t.clinic_id, t.pricelist_id) IS NOT DISTINCT FROM (c.clinic_id, c.pricelist_id)
LEFT JOIN records_in_subtree l ON l.record_id = c.record_id
LEFT JOIN patient_age_bands p ON p.patient_id = c.patient_id
