-- Lines whose buyer, supplier or product is listed (expired or not), with the reasons of the
-- entries still valid on 2026-01-01 in the order buyer, supplier, product.
WITH listed AS (
    SELECT entity_id, reason, coalesce(expiry_date, DATE '2099-12-31') AS expiry_date
    FROM whitelist
    WHERE entity_id IS NOT NULL AND entity_id <> ''
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY entry_seq DESC) = 1
)
SELECT c.load_seq,
       CASE WHEN b.entity_id IS NOT NULL OR s.entity_id IS NOT NULL OR k.entity_id IS NOT NULL THEN 1 ELSE 0 END
           AS whitelisted,
       concat_ws(';',
           CASE WHEN b.expiry_date >= DATE '2026-01-01' THEN b.entity_id || ':' || coalesce(b.reason, '') END,
           CASE WHEN s.expiry_date >= DATE '2026-01-01' THEN s.entity_id || ':' || coalesce(s.reason, '') END,
           CASE WHEN k.expiry_date >= DATE '2026-01-01' THEN k.entity_id || ':' || coalesce(k.reason, '') END)
           AS whitelist_reason
FROM cleaned c
LEFT JOIN listed b ON c.smtr_name = b.entity_id
LEFT JOIN listed s ON c.sup_short_name = s.entity_id
LEFT JOIN listed k ON c.sku_name = k.entity_id
