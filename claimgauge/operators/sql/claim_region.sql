-- uses: resolved_regions
SELECT c.record_id, r.region_source, r.region
FROM claims c
JOIN resolved_regions r
    ON (r.program_region, r.clinic_id, r.patient_id, r.company_id)
    IS NOT DISTINCT FROM (c.program_region, c.clinic_id, c.patient_id, c.company_id)
