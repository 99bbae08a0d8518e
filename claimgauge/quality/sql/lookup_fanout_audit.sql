-- uses: claim_match_counts
SELECT
    service_month, clinic_id,
    count(*) AS claim_rows,
    count(*) FILTER (region_rows > 1) AS region_repeats,
    count(*) FILTER (tier_rows > 1) AS tier_repeats,
    count(*) FILTER (lab_rows > 1) AS lab_repeats,
    coalesce(sum(loss), 0)::DECIMAL(28, 2) AS billed_loss,
    coalesce(sum(loss * region_rows * tier_rows * lab_rows), 0)::DECIMAL(28, 2) AS counted_loss
FROM claim_match_counts
GROUP BY ALL
HAVING max(region_rows * tier_rows * lab_rows) > 1
