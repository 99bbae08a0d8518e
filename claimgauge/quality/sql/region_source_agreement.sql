-- uses: address_region, clinic_region_profile, region_codes
WITH programs AS (
    SELECT title, coalesce(min(code), 0) AS program_code
    FROM regions
    LEFT JOIN region_codes USING (group_title)
    GROUP BY title
    HAVING count(DISTINCT group_title) = 1
),
clinics AS (
    SELECT clinic_id, coalesce(code, 0) AS clinic_code
    FROM clinic_region_profile
    LEFT JOIN region_codes ON group_title = group_titles
    WHERE n_groups = 1
)
SELECT
    program_code, clinic_code, a.region AS address_code,
    count(*) AS claim_rows,
    count(DISTINCT (c.patient_id, c.clinic_id)) AS pairs,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
FROM claims c
JOIN address_region a ON (a.patient_id, a.company_id) IS NOT DISTINCT FROM (c.patient_id, c.company_id)
LEFT JOIN programs ON title = program_region
LEFT JOIN clinics USING (clinic_id)
GROUP BY ALL
