WITH runs(run_no, scope, sources) AS (
    VALUES (1, 'history', ['history']), (2, 'with feed', ['history', 'feed'])
),
stages(table_name, content, has_revenue) AS (
    VALUES
        ('raw_transactions', 'raw lines', false),
        ('clean_transactions', 'clean lines', true),
        ('rfm_base', 'customers', true),
        ('rfm_scored', 'customers', true),
        ('rfm_segmented', 'customers', true),
        ('customer_tenure', 'customers', false),
        ('clv_analysis', 'identified', true),
        ('churn_analysis', 'identified', true),
        ('customer_master', 'identified', true)
),
amounts AS (
    SELECT run_no, 'raw lines' AS content, 0::DOUBLE AS amount
    FROM typed_lines JOIN runs ON source IN sources
    UNION ALL
    SELECT run_no, 'clean lines', total_price FROM kept_lines JOIN runs ON source IN sources
    UNION ALL
    SELECT run_no, 'customers', monetary FROM scoped_customers JOIN runs USING (scope)
    UNION ALL
    SELECT run_no, 'identified', monetary FROM scoped_masters JOIN runs USING (scope)
)
SELECT
    run_no,
    table_name,
    count(amount) AS row_count,
    if(has_revenue, coalesce(sum(amount::DECIMAL(38, 6)), 0)::VARCHAR::DOUBLE, NULL) AS revenue
FROM (FROM runs, stages) LEFT JOIN amounts USING (run_no, content)
GROUP BY run_no, table_name, has_revenue
