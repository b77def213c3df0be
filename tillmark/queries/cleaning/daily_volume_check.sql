WITH copies AS (
    SELECT *, count(*) AS n FROM clean_transactions WHERE invoice_date IS NOT NULL GROUP BY ALL
),
busy AS (
    SELECT
        invoice_date::DATE AS invoice_day,
        sum(n)::BIGINT AS n,
        100 * sum(n - 1) / sum(n) AS repeated_pct
    FROM copies
    GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT invoice_day + range::INTEGER AS invoice_day
    FROM busy, range(29)
    WHERE busy.invoice_day + range::INTEGER <= (SELECT max(invoice_day) FROM busy)
),
compared AS (
    SELECT
        invoice_day,
        coalesce(n, 0) AS clean_rows,
        repeated_pct,
        quantile_cont(coalesce(n, 0), [0.25, 0.5, 0.75]) OVER around AS q,
        count(n) OVER around AS busy_days
    FROM calendar LEFT JOIN busy USING (invoice_day)
    WINDOW around AS (
        PARTITION BY dayofweek(invoice_day) ORDER BY invoice_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING
    )
)
SELECT invoice_day, clean_rows, q[2] AS usual_rows, repeated_pct, CASE
    WHEN clean_rows = 0 THEN 'missing'
    WHEN busy_days = 1 THEN 'stray'
    WHEN repeated_pct > 30 THEN 'repeated'
    WHEN 3 * clean_rows < 2 * q[2] AND clean_rows < 4 * q[1] - 3 * q[3] THEN 'low'
    WHEN 2 * clean_rows > 3 * q[2] AND clean_rows > 4 * q[3] - 3 * q[1] THEN 'high'
    ELSE 'usual'
END AS volume
FROM compared
WHERE clean_rows + q[3] > 0
