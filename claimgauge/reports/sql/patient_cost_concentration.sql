-- uses: dated_claims
WITH costs AS (
    SELECT service_year, patient_id, coalesce(sum(loss), 0) AS yearly_cost
    FROM dated_claims
    WHERE service_year IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY service_year ORDER BY yearly_cost DESC, patient_id) AS r,
        count(*) OVER (PARTITION BY service_year) AS n
    FROM costs
)
SELECT
    *,
    (sum(loss) OVER (PARTITION BY service_year ORDER BY bucket))::DOUBLE
        / nullif(sum(loss) OVER (PARTITION BY service_year), 0) AS cum_share
FROM (
    SELECT
        service_year,
        (100 * (r - 1) // n + 1)::INT AS bucket,
        count(*) AS patient_count,
        sum(yearly_cost)::DECIMAL(28, 2) AS loss,
        min(yearly_cost)::DECIMAL(28, 2) AS min_cost
    FROM placed
    GROUP BY ALL
)
