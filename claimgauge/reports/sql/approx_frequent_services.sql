SELECT clinic_id, service_id, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM claims
JOIN record_services USING (record_id)
WHERE clinic_id IS NOT NULL AND service_id IS NOT NULL
GROUP BY clinic_id, service_id
QUALIFY approx_count * 1000 >= total_count
