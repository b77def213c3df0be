WITH totals AS (
    SELECT
        country,
        customer_id,
        (SELECT reference_day FROM clean_date_range) - max(invoice_date)::DATE AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(total_price::DECIMAL(38, 6))::VARCHAR::DOUBLE AS monetary
    FROM clean_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY country, customer_id
),
scored AS (
    SELECT
        *,
        ntile(5) OVER (peers ORDER BY -recency, customer_id)::INTEGER AS r_score,
        ntile(5) OVER (peers ORDER BY frequency, customer_id)::INTEGER AS f_score,
        ntile(5) OVER (peers ORDER BY monetary, customer_id)::INTEGER AS m_score
    FROM totals
    WINDOW peers AS (PARTITION BY country)
)
SELECT * FROM scored JOIN score_cells USING (r_score, f_score, m_score)
