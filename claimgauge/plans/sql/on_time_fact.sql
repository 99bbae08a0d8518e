-- uses: monthly_loss_fact
-- The fact rows that plans rest on, with their segment as one value.
SELECT *, (service_type_id, region, holding_size, clinic_id, price_category) AS segment
FROM monthly_loss_fact
WHERE date_diff('month', service_month, finalized_month) <= 1
