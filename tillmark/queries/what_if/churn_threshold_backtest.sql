WITH buyers AS (
    SELECT
        cutoff - max(invoice_date::DATE) FILTER (invoice_date::DATE <= cutoff) AS silent,
        max(invoice_date::DATE) <= cutoff AS is_gone
    FROM clean_transactions, (SELECT reference_day - 180 AS cutoff FROM clean_date_range)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, cutoff
)
SELECT
    threshold_days,
    count(silent) AS customers,
    count(*) FILTER (silent > threshold_days) AS flagged,
    count(*) FILTER (is_gone) AS gone,
    count(*) FILTER (silent > threshold_days AND is_gone) AS flagged_and_gone,
    100 * flagged_and_gone / nullif(flagged, 0) AS precision_pct,
    100 * flagged_and_gone / nullif(gone, 0) AS recall_pct
FROM unnest([30, 60, 90, 120, 180, 365]) AS thresholds (threshold_days) LEFT JOIN buyers ON true
GROUP BY threshold_days
