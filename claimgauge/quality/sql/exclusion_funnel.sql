-- uses: dated_claims
SELECT
    service_month,
    CASE
        WHEN service_year IS NULL OR service_year < 2020 THEN 'date'
        WHEN accounting_type IS DISTINCT FROM 'fronting_risk' THEN 'accounting'
        WHEN coalesce(contract_type, '') NOT IN ('fronting_mixed', 'fronting_risk') THEN 'contract'
        WHEN NOT has_registry THEN 'no_registry'
        WHEN h.holding_id IS NULL THEN 'no_holding'
        WHEN exclude_from_all THEN 'test_holding'
        WHEN partnership THEN 'partnership'
        WHEN exclude_from_all IS NULL OR partnership IS NULL THEN 'null_flag'
        ELSE 'eligible'
    END AS outcome,
    count(*) AS claim_rows,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
FROM dated_claims c
LEFT JOIN holdings h ON h.holding_id = c.holding_id
GROUP BY ALL
