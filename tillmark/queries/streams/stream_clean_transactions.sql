SELECT * EXCLUDE (source) FROM kept_lines WHERE source = 'feed'
