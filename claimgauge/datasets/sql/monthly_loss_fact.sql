-- uses: counted_claims, resolved_regions, resolved_categories, laboratory_links, patient_age_bands
WITH multiplied AS (
    SELECT c.*, r.region, t.price_category, c.service_type_id = 1 AND l.record_id IS NOT NULL AS is_lab
    FROM counted_claims c
    JOIN resolved_regions r
        ON (r.program_region, r.clinic_id, r.patient_id, r.company_id)
        IS NOT DISTINCT FROM (c.program_region, c.clinic_id, c.patient_id, c.company_id)
    JOIN resolved_categories t
        ON (t.clinic_id, t.pricelist_id) IS NOT DISTINCT FROM (c.clinic_id, c.pricelist_id)
    LEFT JOIN laboratory_links l ON l.record_id = c.record_id
)
SELECT
    holding_id, holding_name, holding_size, region, price_category,
    if(is_lab, 0, m.service_type_id) AS service_type_id,
    if(is_lab, 'Лаборатория', m.service_type) AS service_type,
    patient_id, clinic_id, clinic_title, service_month, finalized_month, priority, age_band,
    count(DISTINCT record_id) AS services,
    sum(COLUMNS('^loss'))::DECIMAL(28, 2)
FROM multiplied m
LEFT JOIN patient_age_bands USING (patient_id)
GROUP BY ALL
