-- uses: counted_claims, address_region, clinic_region_profile, region_codes, clinic_price_tiers
-- uses: laboratory_links, patient_age_bands
WITH looked_up AS (
    SELECT
        c.*,
        coalesce(
            (SELECT min(r.group_title) FROM regions r WHERE r.title = c.program_region),
            (SELECT p.group_titles FROM clinic_region_profile p WHERE p.clinic_id = c.clinic_id AND n_groups = 1)
        ) AS group_title,
        (
            SELECT min(t.tier)
            FROM clinic_price_tiers t
            WHERE t.clinic_id = c.clinic_id AND (c.clinic_id NOT IN (409, 443) OR t.pricelist_id = c.pricelist_id)
        ) AS tier,
        c.service_type_id = 1 AND c.record_id IN (SELECT record_id FROM laboratory_links) AS is_lab
    FROM counted_claims c
)
SELECT
    holding_id, holding_name, holding_size,
    if(c.group_title IS NULL, a.region, g.code) AS region,
    coalesce(tier, if(clinic_id = 409, 'standart', 'econom')) AS price_category,
    if(is_lab, 0, c.service_type_id) AS service_type_id,
    if(is_lab, 'Лаборатория', c.service_type) AS service_type,
    c.patient_id, clinic_id, clinic_title, service_month, finalized_month, priority, age_band,
    count(DISTINCT record_id) AS services,
    sum(COLUMNS('^loss'))::DECIMAL(28, 2)
FROM looked_up c
JOIN address_region a ON (a.patient_id, a.company_id) IS NOT DISTINCT FROM (c.patient_id, c.company_id)
LEFT JOIN region_codes g ON g.group_title = c.group_title
LEFT JOIN patient_age_bands b ON b.patient_id = c.patient_id
GROUP BY ALL
