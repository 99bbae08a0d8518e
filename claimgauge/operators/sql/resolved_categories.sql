-- uses: clinic_price_tiers
-- The price category rows of every clinic and price list that was billed.
SELECT k.*, coalesce(t.tier, if(k.clinic_id = 409, 'standart', 'econom')) AS price_category
FROM (SELECT DISTINCT clinic_id, pricelist_id FROM claims) k
LEFT JOIN clinic_price_tiers t
    ON t.clinic_id = k.clinic_id AND (k.clinic_id NOT IN (409, 443) OR t.pricelist_id = k.pricelist_id)
