-- uses: dated_claims
-- The eligible claims with all their columns.
SELECT c.*, h.holding_size
FROM dated_claims c
JOIN holdings h USING (holding_id)
WHERE has_registry
    AND service_year >= 2020
    AND accounting_type = 'fronting_risk'
    AND contract_type IN ('fronting_mixed', 'fronting_risk')
    AND h.exclude_from_all IS FALSE
    AND h.partnership IS FALSE
