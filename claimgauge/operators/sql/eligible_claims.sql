-- uses: counted_claims
SELECT
    record_id, registry_id, holding_id, patient_id, clinic_id, service_month, finalized_month, on_time,
    loss, loss_fr, loss_exp, loss_fr_exp
FROM counted_claims
