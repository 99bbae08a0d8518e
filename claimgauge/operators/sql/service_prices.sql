-- uses: dated_claims
-- The dated claims whose loss is the price of exactly one service at a known clinic.
SELECT c.*, s.service_id
FROM dated_claims c
JOIN (
    SELECT record_id, min(service_id) AS service_id
    FROM record_services
    GROUP BY ALL
    HAVING count(DISTINCT service_id) = 1
) s USING (record_id)
WHERE service_date IS NOT NULL AND clinic_id IS NOT NULL AND loss > 0
