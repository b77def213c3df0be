SELECT
    file_id,
    count(*) AS raw_rows,
    count(*) FILTER (is_clean) AS clean_rows,
    coalesce(sum(units * price) FILTER (is_clean), 0) AS revenue
FROM typed_lines
WHERE source = 'landing'
GROUP BY file_id
