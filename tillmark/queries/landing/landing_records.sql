-- Every record of every delivered file as a list of fields, and whether the file's header is right.
WITH texts AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
    ).list_filter(lambda x: x != '') AS records
    FROM landing_files
),
cut AS (
    SELECT file_id, generate_subscripts(records, 1) AS record_no, [
        nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM texts
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) IS NOT DISTINCT FROM [
    'invoice_no', 'stock_code', 'description', 'quantity',
    'invoice_date', 'unit_price', 'customer_id', 'country'
] AS accepted
FROM cut
