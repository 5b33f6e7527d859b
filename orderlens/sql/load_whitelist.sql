-- One current entry per listed entity: the largest entry_seq wins, no expiry means 2099-12-31.
SELECT entity_id, reason, coalesce(expiry_date, DATE '2099-12-31') AS expiry_date, approved_by
FROM whitelist
WHERE entity_id IS NOT NULL AND entity_id <> ''
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY entry_seq DESC) = 1
