WITH pointers (link, pointer) AS (
    SELECT 'claims.registry_id', registry_id::TEXT FROM claims
    UNION ALL SELECT 'claims.patient_id', patient_id FROM claims
    UNION ALL SELECT 'claims.company_id', company_id FROM claims
    UNION ALL SELECT 'claims.holding_id', holding_id FROM claims
    UNION ALL SELECT 'claims.clinic_id', clinic_id FROM claims
    UNION ALL SELECT 'claims.program_region', program_region FROM claims
    UNION ALL SELECT 'record_services.record_id', record_id FROM record_services
    UNION ALL SELECT 'record_services.service_id', service_id FROM record_services
    UNION ALL SELECT 'clinic_sites.city_id', city_id FROM clinic_sites
    UNION ALL SELECT 'cities.region_id', region_id FROM cities
    UNION ALL SELECT 'pricelist_groups.group_id', group_id FROM pricelist_groups
),
targets (link, pointer) AS (
    SELECT 'claims.registry_id', registry_id::TEXT FROM registries
    UNION ALL SELECT 'claims.patient_id', patient_id FROM patients
    UNION ALL SELECT 'claims.company_id', company_id FROM companies
    UNION ALL SELECT 'claims.holding_id', holding_id FROM holdings
    UNION ALL SELECT 'claims.clinic_id', clinic_id FROM clinic_sites
    UNION ALL SELECT 'claims.program_region', title FROM regions
    UNION ALL SELECT 'record_services.record_id', record_id FROM claims
    UNION ALL SELECT 'record_services.service_id', service_id FROM service_tree
    UNION ALL SELECT 'clinic_sites.city_id', city_id FROM cities
    UNION ALL SELECT 'cities.region_id', region_id FROM regions
    UNION ALL SELECT 'pricelist_groups.group_id', group_id FROM group_clusters
),
links (link) AS (
    SELECT unnest([
        'claims.registry_id', 'claims.patient_id', 'claims.company_id', 'claims.holding_id', 'claims.clinic_id',
        'claims.program_region', 'record_services.record_id', 'record_services.service_id',
        'clinic_sites.city_id', 'cities.region_id', 'pricelist_groups.group_id'
    ])
)
SELECT
    link,
    count(pointers.link) AS row_count,
    count(pointers.link) - count(pointer) AS null_rows,
    count(pointer) FILTER (matches IS NULL) AS orphan_rows,
    count(DISTINCT pointer) FILTER (matches IS NULL) AS orphan_values,
    count(*) FILTER (matches > 1) AS ambiguous_rows
FROM links
LEFT JOIN pointers USING (link)
LEFT JOIN (SELECT link, pointer, count(*) AS matches FROM targets GROUP BY ALL) USING (link, pointer)
GROUP BY ALL
