-- uses: cluster_tiers
SELECT DISTINCT
    clinic_id,
    if(clinic_id IN (409, 443), pricelist_id, NULL) AS pricelist_id,
    coalesce(t.tier, CASE clinic_id WHEN 409 THEN 'standart' WHEN 443 THEN NULL ELSE 'econom' END) AS tier
FROM pricelist_groups
LEFT JOIN group_clusters USING (group_id)
LEFT JOIN cluster_tiers t USING (cluster_title)
WHERE clinic_id IS NOT NULL
