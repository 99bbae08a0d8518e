-- One row for every link and path that puts a record in the laboratory branch.
SELECT record_id
FROM record_services
JOIN service_tree USING (service_id)
WHERE list_contains(path, 353)
