-- uses: plan_parts
-- The rows of both published plans, tagged.
SELECT
    strftime(plan_start, 'plan_%Y_%m') AS scenario,
    report_month, holding_size, region, price_category, service_type_id, service_type, clinic_title,
    kept.pairs + k / 12 * base.pairs AS planned_pairs,
    clinic_id,
    kept.loss + weight * base.loss AS loss,
    kept.loss_fr + weight * base.loss_fr AS loss_fr,
    kept.loss_exp + weight * base.loss_exp AS loss_exp,
    kept.loss_fr_exp + weight * base.loss_fr_exp AS loss_fr_exp
FROM (SELECT *, k / 12 * if(service_type_id = 2, 1.20, 1.04) AS weight FROM plan_parts)
