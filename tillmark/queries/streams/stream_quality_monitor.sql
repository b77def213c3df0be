WITH sent AS (
    SELECT sent_at::DATE AS sent_day, count(*) AS deliveries FROM transaction_feed GROUP BY 1
)
SELECT
    sent_day,
    deliveries,
    count(*) AS distinct_records,
    count(*) FILTER (is_guest) AS missing_customer,
    count(*) FILTER (is_cancelled) AS cancelled_lines,
    count(*) FILTER (is_non_positive) AS non_positive,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (sent_at > moment + INTERVAL 24 HOUR) AS late_records
FROM typed_lines JOIN sent ON sent_at::DATE = sent_day
GROUP BY ALL
