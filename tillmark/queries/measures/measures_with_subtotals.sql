SELECT
    slice[2][1] = 'y' AS by_month, slice[2][2] = 'y' AS by_country, slice[2][3] = 'y' AS by_segment,
    slice[3]::DATE AS invoice_month, slice[4] AS country, slice[5] AS segment, * EXCLUDE (slice)
FROM sliced_measures
WHERE slice[1] = 'subtotal'
