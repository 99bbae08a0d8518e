-- uses: dated_claims
SELECT
    record_id, registry_id, loss, loss_fr, loss_exp, loss_fr_exp,
    count(*) OVER same_record AS copies,
    count(DISTINCT (registry_id, loss, loss_fr, loss_exp, loss_fr_exp)) OVER same_record AS versions,
    (sum(coalesce(loss, 0)) OVER same_record - coalesce(loss, 0))::DECIMAL(28, 2) AS surplus_loss
FROM dated_claims
WINDOW same_record AS (PARTITION BY record_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_id
    ORDER BY
        finalized_at DESC NULLS LAST, registry_id DESC NULLS LAST, loss DESC NULLS LAST,
        loss_fr DESC NULLS LAST, loss_exp DESC NULLS LAST, loss_fr_exp DESC NULLS LAST
)
