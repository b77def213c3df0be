SELECT slice[2]::BIGINT AS filter_id, * EXCLUDE (slice)
FROM sliced_measures
WHERE slice[1] = 'filter'
