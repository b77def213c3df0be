WITH steps(step_no, reason) AS (
    VALUES (1, 'missing_customer'), (2, 'missing_invoice'), (3, 'cancelled'),
        (4, 'unreadable_quantity'), (5, 'non_positive_quantity'),
        (6, 'unreadable_price'), (7, 'non_positive_price')
),
counted AS (
    SELECT
        step_no,
        reason,
        count(reasons) AS failing_rows,
        count(*) FILTER (split_part(reasons, ',', 1) = reason) AS dropped_rows
    FROM steps
    LEFT JOIN (SELECT reasons, unnest(string_split(reasons, ',')) AS reason FROM rejected_lines)
        USING (reason)
    GROUP BY ALL
)
SELECT
    *,
    ((SELECT count(*) FROM raw_transactions) - sum(dropped_rows) OVER (ORDER BY step_no))::BIGINT
        AS remaining_rows
FROM counted
