SELECT slice[5] AS segment, * EXCLUDE (slice)
FROM sliced_measures
WHERE slice[:2] = ['subtotal', 'nny']
