-- The records that break no rule, with the columns that all kinds share.
SELECT line_id, item, kind, target, doc, doc ->> 'tenant_id' AS tenant_id,
       doc ->> 'vendor' AS vendor, upper(doc ->> 'symbol') AS symbol
FROM {{records}} ANTI JOIN {{record_faults}} USING (line_id, item)
