-- The raw lines that revisions add.
SELECT invoice_no, invoice_date, customer_id, country, unnest(new_lines, recursive := true)
FROM winning_revisions
WHERE revision_kind = 'restate'
