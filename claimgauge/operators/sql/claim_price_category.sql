-- uses: resolved_categories
SELECT c.record_id, c.clinic_id, c.pricelist_id, t.price_category
FROM claims c
JOIN resolved_categories t ON (t.clinic_id, t.pricelist_id) IS NOT DISTINCT FROM (c.clinic_id, c.pricelist_id)
