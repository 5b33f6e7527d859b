-- Cleaned order lines in DuckDB SQL over the raw order_lines table; the cleaning operators are
-- tested against this statement.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(replace(replace(tax_price, ',', ''), '万', '')),
                                    '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(replace(replace(tax_price, ',', ''), '万', '')) AS DOUBLE)
                  * CASE WHEN strpos(tax_price, '万') > 0 THEN 10000 ELSE 1 END END AS p_price,
        CASE WHEN regexp_full_match(trim(origin_tax_price), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(origin_tax_price) AS DOUBLE) END AS p_origin,
        CASE WHEN regexp_full_match(trim(replace(replace(pur_qty, ',', ''), '万', '')),
                                    '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(replace(replace(pur_qty, ',', ''), '万', '')) AS DOUBLE)
                  * CASE WHEN strpos(pur_qty, '万') > 0 THEN 10000 ELSE 1 END END AS p_qty,
        CASE WHEN regexp_full_match(trim(replace(replace(sub_ttl, ',', ''), '万', '')),
                                    '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trim(replace(replace(sub_ttl, ',', ''), '万', '')) AS DOUBLE)
                  * CASE WHEN strpos(sub_ttl, '万') > 0 THEN 10000 ELSE 1 END END AS p_amount,
        CASE WHEN regexp_full_match(submit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(submit_time, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(submit_time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
                  THEN try_strptime(submit_time, '%Y/%m/%d %H:%M') END AS p_time
    FROM order_lines
    WHERE ord_status_name IS NULL OR ord_status_name NOT IN ('交易关闭', '取消', '新建', '待付款')
),
typed AS (
    SELECT load_seq, order_id, ord_item_id, CAST(p_time AS TIMESTAMP) AS submit_time, smtr_name,
           thd_dept_short_name, sec_dept_short_name, sup_short_name, sku_id, sku_name, four_cat_name,
           coalesce(p_price, p_origin) AS tax_price, CAST(trunc(coalesce(p_qty, 0)) AS BIGINT) AS pur_qty,
           p_amount AS sub_ttl, consigner_name, proj_name, rec_address
    FROM parsed
),
valid AS (
    SELECT * FROM typed
    WHERE pur_qty > 0 AND sub_ttl IS NOT NULL AND sub_ttl > 0
      AND submit_time IS NOT NULL
      AND submit_time BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
      AND sku_id IS NOT NULL AND tax_price IS NOT NULL AND smtr_name IS NOT NULL
      AND sup_short_name IS NOT NULL AND thd_dept_short_name IS NOT NULL AND four_cat_name IS NOT NULL
),
first_item AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ord_item_id ORDER BY load_seq) = 1
),
first_key AS (
    SELECT * FROM first_item
    QUALIFY row_number() OVER (PARTITION BY order_id, sku_id, tax_price, pur_qty, submit_time ORDER BY load_seq) = 1
)
SELECT * FROM first_key WHERE tax_price > 0
