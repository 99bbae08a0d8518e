-- uses: corrected_plans
SELECT * EXCLUDE (plan_start, k) FROM corrected_plans WHERE plan_start = DATE '2022-07-01'
