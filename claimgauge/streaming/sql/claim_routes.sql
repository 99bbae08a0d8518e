-- uses: dated_claims
SELECT
    record_id, registry_id, service_month, finalized_month, loss,
    CASE
        WHEN NOT has_registry THEN 'unmatched'
        WHEN service_month IS NULL THEN 'undated'
        WHEN finalized_month IS NULL THEN 'unfinalized'
        WHEN on_time THEN 'on_time'
        ELSE 'late'
    END AS route
FROM dated_claims
