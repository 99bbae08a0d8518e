-- uses: on_time_fact
WITH years AS (
    SELECT
        service_type_id, region, holding_size, clinic_id, price_category,
        count(DISTINCT (patient_id, clinic_id)) FILTER (year(service_month) = 2021) AS base_pairs,
        count(DISTINCT (patient_id, clinic_id)) FILTER (year(service_month) = 2022) AS actual_pairs,
        coalesce(sum(loss) FILTER (year(service_month) = 2021), 0)::DECIMAL(28, 2) AS base_loss,
        coalesce(sum(loss) FILTER (year(service_month) = 2022), 0)::DECIMAL(28, 2) AS actual_loss
    FROM on_time_fact
    WHERE year(service_month) IN (2021, 2022)
    GROUP BY ALL
)
SELECT
    service_type_id, region, holding_size, clinic_id, price_category,
    CASE
        WHEN base_pairs = 0 THEN 'new'
        WHEN service_type_id IS NULL OR region IS NULL OR holding_size IS NULL OR clinic_id IS NULL
            OR price_category IS NULL THEN 'null_key'
        WHEN actual_pairs = 0 THEN 'lapsed'
    END AS gap,
    base_pairs, actual_pairs, base_loss, actual_loss
FROM years
WHERE gap IS NOT NULL
