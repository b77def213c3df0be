SELECT
    count(*) AS total_rows,
    count(*) FILTER (is_guest) AS missing_customer,
    count(*) FILTER (is_cancelled) AS cancelled_lines,
    count(*) FILTER (is_non_positive) AS non_positive,
    count(*) FILTER (is_guest OR is_cancelled OR is_non_positive) AS any_issue,
    100 * missing_customer / nullif(total_rows, 0) AS missing_customer_pct,
    100 * cancelled_lines / nullif(total_rows, 0) AS cancelled_pct,
    100 * non_positive / nullif(total_rows, 0) AS non_positive_pct
FROM typed_lines
WHERE source = 'history'
