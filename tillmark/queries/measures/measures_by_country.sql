SELECT slice[4] AS country, * EXCLUDE (slice)
FROM sliced_measures
WHERE slice[:2] = ['subtotal', 'nyn']
