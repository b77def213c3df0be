SELECT * FROM clean_transactions ANTI JOIN winning_revisions USING (invoice_no)
UNION ALL
SELECT * EXCLUDE (source, record_id, sent_at) FROM kept_lines WHERE source = 'restated'
