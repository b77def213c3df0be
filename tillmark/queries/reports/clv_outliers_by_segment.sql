WITH quartiles AS (
    SELECT
        segment,
        count(*) AS customers,
        list_sort(list(predicted_clv))[ceil(customers / 4)::BIGINT] AS q1_clv,
        list_sort(list(predicted_clv))[ceil(customers / 2)::BIGINT] AS median_clv,
        list_sort(list(predicted_clv))[ceil(3 * customers / 4)::BIGINT] AS q3_clv,
        4 * round(100 * q3_clv) - 3 * round(100 * q1_clv) AS fence
    FROM customer_master
    GROUP BY segment
)
SELECT
    segment, customers, q1_clv, median_clv, q3_clv,
    count(*) FILTER (round(100 * predicted_clv) > fence) AS outliers,
    avg(predicted_clv) AS avg_clv,
    avg(predicted_clv) FILTER (round(100 * predicted_clv) <= fence) AS avg_clv_without_outliers
FROM customer_master JOIN quartiles USING (segment)
GROUP BY ALL
