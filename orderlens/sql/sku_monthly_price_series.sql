-- Mean price per product id and month with the relative change from its previous month with lines.
WITH monthly AS (
    SELECT sku_id, strftime(submit_time, '%Y%m') AS month, avg(tax_price) AS mean_price
    FROM cleaned GROUP BY 1, 2
)
SELECT sku_id, month, mean_price,
       lag(mean_price) OVER (PARTITION BY sku_id ORDER BY month) AS prev_mean,
       abs(mean_price - lag(mean_price) OVER (PARTITION BY sku_id ORDER BY month))
           / lag(mean_price) OVER (PARTITION BY sku_id ORDER BY month) AS change
FROM monthly
