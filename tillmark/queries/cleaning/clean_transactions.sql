SELECT * EXCLUDE (source, record_id, sent_at) FROM kept_lines WHERE source = 'history'
