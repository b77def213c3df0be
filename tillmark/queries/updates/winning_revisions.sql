-- The valid revision that stands for each invoice.
SELECT *
FROM invoice_revisions
WHERE revision_kind IN ('restate', 'void') AND invoice_no != ''
QUALIFY row_number() OVER (
    PARTITION BY invoice_no ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
