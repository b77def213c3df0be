WITH bands AS (
    SELECT
        row_number() OVER (ORDER BY edge)::INTEGER AS band_no,
        edge::DOUBLE AS clv_from,
        lead(edge) OVER (ORDER BY edge)::DOUBLE AS clv_to
    FROM unnest([0, 100, 250, 500, 1000, 2500, 5000, 10000, 25000, 100000]) AS edges (edge)
)
SELECT
    band_no, clv_from, clv_to,
    count(customer_id) AS customers,
    coalesce(sum(predicted_clv), 0) AS total_predicted_clv,
    100 * customers / nullif(sum(customers) OVER (), 0) AS customer_pct
FROM bands LEFT JOIN customer_master
    ON predicted_clv >= clv_from AND (predicted_clv < clv_to OR clv_to IS NULL)
GROUP BY band_no, clv_from, clv_to
