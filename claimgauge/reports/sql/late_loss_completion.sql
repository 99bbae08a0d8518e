-- uses: late_data_triangle
WITH factors AS (
    SELECT
        t.lag_months,
        coalesce(sum(n.cum_loss)::DOUBLE / nullif(sum(t.cum_loss), 0), 1) AS loss_factor,
        coalesce(sum(n.cum_pairs)::DOUBLE / nullif(sum(t.cum_pairs), 0), 1) AS pair_factor
    FROM late_data_triangle t
    JOIN late_data_triangle n ON n.service_month = t.service_month AND n.lag_months = t.lag_months + 1
    GROUP BY ALL
),
latest AS (
    SELECT service_month, lag_months AS last_lag, cum_loss AS known_loss, cum_pairs AS known_pairs
    FROM late_data_triangle
    QUALIFY lag_months = max(lag_months) OVER (PARTITION BY service_month)
)
SELECT *, final_loss / nullif(final_pairs, 0) AS final_avg_bill
FROM (
    SELECT
        latest.*,
        any_value(known_loss) * coalesce(product(loss_factor), 1) AS final_loss,
        any_value(known_pairs) * coalesce(product(pair_factor), 1) AS final_pairs
    FROM latest
    LEFT JOIN factors ON lag_months >= last_lag
    GROUP BY ALL
)
