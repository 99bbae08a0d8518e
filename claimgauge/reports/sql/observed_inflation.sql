-- uses: service_prices
WITH items AS (
    SELECT service_year, service_type_id, clinic_id, service_id, count(*) AS quantity, avg(loss) AS price
    FROM service_prices
    WHERE service_date BETWEEN '2020-01-01' AND '2023-06-30'
    GROUP BY ALL
)
SELECT
    n.service_year, n.service_type_id,
    count(*) AS matched_items,
    sum(n.price * e.quantity) / sum(e.price * e.quantity) AS price_index,
    if(n.service_type_id = 2, 1.20, 1.04)::DOUBLE AS assumed_index
FROM items n
JOIN items e
    ON e.service_year = n.service_year - 1
    AND e.service_type_id IS NOT DISTINCT FROM n.service_type_id
    AND e.clinic_id = n.clinic_id
    AND e.service_id = n.service_id
GROUP BY ALL
