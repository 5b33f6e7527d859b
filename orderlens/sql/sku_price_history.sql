-- Statistics of the product's earlier prices per line, with the category fill rules.
WITH hist AS (
    SELECT load_seq, sku_name,
        avg(tax_price) OVER w AS p_avg, median(tax_price) OVER w AS p_med,
        stddev_samp(tax_price) OVER w AS p_std, max(tax_price) OVER w AS p_max, min(tax_price) OVER w AS p_min,
        avg(tax_price) OVER (PARTITION BY four_cat_name ORDER BY submit_time, load_seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cat_avg
    FROM cleaned
    WINDOW w AS (PARTITION BY sku_name ORDER BY submit_time, load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT load_seq,
    coalesce(CASE WHEN sku_name IS NOT NULL THEN p_avg END, cat_avg, 0) AS avg_price,
    coalesce(CASE WHEN sku_name IS NOT NULL THEN p_med END, cat_avg, 0) AS median_price,
    coalesce(CASE WHEN sku_name IS NOT NULL THEN p_std END, 1.0) AS std_price,
    coalesce(CASE WHEN sku_name IS NOT NULL THEN p_max END, cat_avg, 0) AS max_price,
    coalesce(CASE WHEN sku_name IS NOT NULL THEN p_min END, cat_avg, 0) AS min_price,
    coalesce(cat_avg, 0) AS cat_avg_price
FROM hist
