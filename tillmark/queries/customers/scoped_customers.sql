-- Everything known of each customer, for each selection of lines (`scope`) that a result uses.
WITH scoped AS (
    SELECT source AS scope, * FROM kept_lines WHERE source IN ('history', 'landing')
    UNION ALL BY NAME
    SELECT 'with feed' AS scope, * FROM kept_lines WHERE source IN ('history', 'feed')
    UNION ALL BY NAME
    SELECT 'revised' AS scope, * FROM invoice_revisions_merge
    UNION ALL BY NAME
    SELECT 'a year ago' AS scope, * FROM clean_transactions
    QUALIFY invoice_date::DATE <= (max(invoice_date) OVER ())::DATE - 365
    UNION ALL BY NAME
    SELECT snapshot_month::VARCHAR AS scope, customer_id, invoice_no, invoice_date, total_price
    FROM clean_transactions JOIN snapshot_months
        ON date_trunc('month', invoice_date) <= snapshot_month
),
totals AS (
    SELECT
        scope,
        customer_id,
        min(invoice_date) AS first_purchase,
        max(invoice_date) AS last_purchase,
        count(DISTINCT invoice_no) AS frequency,
        sum(total_price::DECIMAL(38, 6))::VARCHAR::DOUBLE AS monetary
    FROM scoped
    GROUP BY ALL
),
scored AS (
    SELECT
        *,
        (max(last_purchase) OVER peers)::DATE - last_purchase::DATE AS recency,
        last_purchase::DATE - first_purchase::DATE AS tenure_days,
        ntile(5) OVER (peers ORDER BY last_purchase::DATE, customer_id)::INTEGER AS r_score,
        ntile(5) OVER (peers ORDER BY frequency, customer_id)::INTEGER AS f_score,
        ntile(5) OVER (peers ORDER BY monetary, customer_id)::INTEGER AS m_score
    FROM totals
    WINDOW peers AS (PARTITION BY scope)
)
SELECT * FROM scored JOIN score_cells USING (r_score, f_score, m_score)
