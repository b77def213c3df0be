SELECT
    segment,
    count(*) AS customers,
    sum(monetary::DECIMAL(38, 6))::DOUBLE AS revenue,
    100 * customers / sum(customers) OVER () AS customer_pct,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_pct,
    100 * sum(revenue) OVER (ORDER BY revenue DESC, segment) / nullif(sum(revenue) OVER (), 0)
        AS cumulative_revenue_pct
FROM customer_master
GROUP BY segment
