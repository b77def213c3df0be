WITH counted AS (
    SELECT
        file_id,
        if(bool_and(accepted), 'accepted', 'bad_header') AS status,
        count(*) FILTER (accepted AND record_no > 1 AND len(fields) = 8) AS loaded,
        count(*) FILTER (accepted AND len(fields) != 8) AS malformed
    FROM landing_records
    GROUP BY file_id
)
SELECT
    file_id,
    file_name,
    coalesce(status, 'empty') AS file_status,
    coalesce(loaded, 0) AS loaded_records,
    coalesce(malformed, 0) AS malformed_records,
    (
        SELECT min(e.file_id) FROM landing_files AS e
        WHERE e.csv_text = f.csv_text AND e.csv_text != '' AND e.file_id < f.file_id
    ) AS repeat_of
FROM landing_files AS f LEFT JOIN counted USING (file_id)
