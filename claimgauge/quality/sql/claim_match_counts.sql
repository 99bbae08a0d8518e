-- uses: counted_claims, resolved_categories, laboratory_links
-- The eligible claims, with the number of rows that each ambiguous lookup makes of them.
SELECT
    c.*,
    greatest((SELECT count(*) FROM regions r WHERE r.title = c.program_region), 1) AS region_rows,
    (
        SELECT count(*)
        FROM resolved_categories t
        WHERE t.clinic_id IS NOT DISTINCT FROM c.clinic_id AND t.pricelist_id IS NOT DISTINCT FROM c.pricelist_id
    ) AS tier_rows,
    greatest((SELECT count(*) FROM laboratory_links l WHERE l.record_id = c.record_id), 1) AS lab_rows
FROM counted_claims c
