-- uses: dated_claims
SELECT
    record_id, registry_id, service_date, patient_id, clinic_id, loss,
    concat_ws(
        ',',
        if(service_date <= DATE '2023-07-15', NULL, 'bad_date'),
        if(patient_id IS NULL OR clinic_id IS NULL, 'no_pair', NULL),
        if(has_registry, NULL, 'no_registry'),
        if(loss IS NULL, 'no_amount', NULL),
        if(abs(loss_fr) > abs(loss) OR abs(loss_exp) > abs(loss) OR abs(loss_fr_exp) > abs(loss), 'amount_grew', NULL)
    ) AS reasons
FROM dated_claims
WHERE reasons <> ''
