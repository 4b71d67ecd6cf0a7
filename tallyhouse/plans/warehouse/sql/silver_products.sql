SELECT prd_id, replace(raw.prd_key[1:5], '-', '_') AS cat_id, raw.prd_key[7:] AS prd_key, prd_nm, prd_cost,
       coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}[lower(trim(raw.prd_line, ' '))],
                'NA') AS prd_line,
       raw.prd_start_dt::DATE AS prd_start_dt,
       (lead(raw.prd_start_dt) OVER succession)::DATE - 1 AS prd_end_dt
FROM crm_prd_info AS raw
WINDOW succession AS (
    PARTITION BY raw.prd_key
    ORDER BY raw.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
             raw.prd_line NULLS FIRST
)
