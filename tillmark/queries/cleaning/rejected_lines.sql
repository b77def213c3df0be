SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    concat_ws(',',
        CASE WHEN is_guest THEN 'missing_customer' END,
        CASE WHEN invoice_no IS NULL THEN 'missing_invoice' END,
        CASE WHEN is_cancelled THEN 'cancelled' END,
        CASE WHEN units IS NULL THEN 'unreadable_quantity' END,
        CASE WHEN units <= 0 THEN 'non_positive_quantity' END,
        CASE WHEN price IS NULL THEN 'unreadable_price' END,
        CASE WHEN price <= 0 THEN 'non_positive_price' END
    ) AS reasons
FROM typed_lines
WHERE source = 'history' AND NOT is_clean
