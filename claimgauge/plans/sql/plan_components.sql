-- uses: plan_parts
SELECT
    plan_start, report_month, k AS horizon,
    service_type_id, region, holding_size, clinic_id, price_category, service_type, clinic_title,
    kept.pairs AS retained_pairs,
    kept.loss AS retained_loss,
    base.pairs AS base_pairs,
    base.loss AS base_loss,
    if(service_type_id = 2, 1.20, 1.04)::DOUBLE AS inflation
FROM plan_parts
