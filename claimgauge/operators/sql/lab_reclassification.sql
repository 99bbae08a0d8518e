-- uses: records_in_subtree
SELECT
    record_id,
    coalesce(links, 0) AS lab_links,
    if(c.service_type_id = 1 AND links > 0, 0, c.service_type_id) AS service_type_id,
    if(c.service_type_id = 1 AND links > 0, 'Лаборатория', c.service_type) AS service_type
FROM claims c
LEFT JOIN records_in_subtree USING (record_id)
