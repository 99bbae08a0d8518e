SELECT
    clinic_id,
    count(DISTINCT group_title) AS n_groups,
    string_agg(DISTINCT group_title, ', ' ORDER BY group_title) AS group_titles,
    count(DISTINCT title) AS n_regions,
    string_agg(DISTINCT title, ', ' ORDER BY title) AS region_titles
FROM clinic_sites
LEFT JOIN cities USING (city_id)
LEFT JOIN regions USING (region_id)
WHERE clinic_id IS NOT NULL
GROUP BY ALL
