SELECT slice[2] AS stock_code, * EXCLUDE (slice) FROM sliced_measures WHERE slice[1] = 'product'
