-- uses: address_region, clinic_region_profile, region_codes
-- The region rows of every combination of the claim columns that bear on the region.
SELECT
    k.*,
    r.group_title AS program_group,
    CASE
        WHEN r.group_title IS NOT NULL THEN 'program'
        WHEN p.clinic_id IS NOT NULL THEN 'clinic'
        ELSE 'address'
    END AS region_source,
    if(region_source = 'address', a.region, g.code) AS region
FROM (SELECT DISTINCT program_region, clinic_id, patient_id, company_id FROM claims) k
JOIN address_region a
    ON a.patient_id IS NOT DISTINCT FROM k.patient_id AND a.company_id IS NOT DISTINCT FROM k.company_id
LEFT JOIN regions r ON r.title = k.program_region
LEFT JOIN clinic_region_profile p ON p.clinic_id = k.clinic_id AND p.n_groups = 1
LEFT JOIN region_codes g ON g.group_title = coalesce(r.group_title, p.group_titles)
