-- The twelve months that end with that of the latest clean line.
SELECT (date_trunc('month', reference_day) - to_months(back::INTEGER))::DATE AS snapshot_month
FROM clean_date_range, range(12) AS months (back)
