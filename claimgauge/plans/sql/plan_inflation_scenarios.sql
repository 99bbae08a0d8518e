-- uses: plan_parts
SELECT *, planned_loss / planned_pairs AS planned_avg_bill
FROM (
    SELECT
        type2_percent, other_percent, report_month, region,
        sum(kept.pairs + k / 12 * base.pairs) AS planned_pairs,
        sum(
            kept.loss + k / 12 * base.loss * (1 + if(service_type_id = 2, type2_percent, other_percent) / 100)
        ) AS planned_loss
    FROM (
        SELECT *, unnest([0, 4, 8, 12]) AS other_percent
        FROM (SELECT *, unnest([10, 20, 30]) AS type2_percent FROM plan_parts)
    )
    WHERE plan_start = DATE '2022-01-01'
    GROUP BY ALL
)
