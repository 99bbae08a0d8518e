SELECT
    registry_id,
    if(received_date < DATE '2023-06-15', received_date, NULL) AS received_date,
    created_at,
    if(finished_at < DATE '2023-06-15', finished_at, NULL) AS finished_at
FROM registries
WHERE created_at IS NULL OR created_at < DATE '2023-06-15'
