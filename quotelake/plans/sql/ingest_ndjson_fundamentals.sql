WITH delivered AS (
    SELECT TRY_CAST(doc ->> 'as_of' AS TIMESTAMPTZ) AS as_of, tenant_id, vendor, symbol,
           TRY_CAST(doc ->> 'total_assets' AS DECIMAL(25, 2)) AS total_assets,
           TRY_CAST(doc ->> 'total_liabilities' AS DECIMAL(25, 2)) AS total_liabilities,
           TRY_CAST(doc ->> 'net_income' AS DECIMAL(25, 2)) AS net_income,
           TRY_CAST(doc ->> 'eps' AS DECIMAL(10, 4)) AS eps
    FROM {{valid_records}}
    WHERE kind = 'fundamentals'
    QUALIFY row_number() OVER (
        PARTITION BY as_of, tenant_id, vendor, symbol ORDER BY line_id DESC
    ) = 1
)
SELECT delivered.*, CASE WHEN created_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM delivered LEFT JOIN fundamentals USING (as_of, tenant_id, vendor, symbol)
UNION ALL BY NAME
SELECT * EXCLUDE (created_at, updated_at), 'keep' AS action
FROM fundamentals ANTI JOIN delivered USING (as_of, tenant_id, vendor, symbol)
