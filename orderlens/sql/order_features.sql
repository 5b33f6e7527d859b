-- Order total and distinct products of each line's order; lines without an order id get 0.
SELECT load_seq,
       CASE WHEN order_id IS NULL THEN 0.0 ELSE sum(sub_ttl) OVER (PARTITION BY order_id) END AS order_total,
       CASE WHEN order_id IS NULL THEN 0 ELSE count(DISTINCT sku_id) OVER (PARTITION BY order_id) END AS sku_count,
       CASE WHEN order_id IS NOT NULL AND count(DISTINCT sku_id) OVER (PARTITION BY order_id) = 1 THEN 1 ELSE 0 END
           AS single_sku
FROM cleaned
