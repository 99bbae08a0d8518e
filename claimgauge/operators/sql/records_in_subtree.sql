-- uses: laboratory_links
SELECT record_id, count(*) AS links FROM laboratory_links GROUP BY ALL
