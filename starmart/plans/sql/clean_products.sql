WITH parsed AS (
    SELECT CASE WHEN regexp_matches(trim(prd_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prd_id) AS INTEGER) END AS prd_id,
           replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
           substr(prd_key, 7) AS number,
           trim(prd_nm) AS prd_nm,
           CASE WHEN regexp_matches(trim(prd_cost), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(prd_cost) AS DOUBLE) END AS cost_number,
           CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
                WHEN 'S' THEN 'Other Sales' ELSE 'n/a' END AS prd_line,
           CASE WHEN regexp_matches(trim(prd_start_dt), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(trim(prd_start_dt) AS DATE) END AS prd_start_dt,
           CAST(loaded_at AS TIMESTAMP) AS dwh_create_date,
           prd_key AS raw_key
    FROM crm_prd_info
    WHERE ends_with(source_file, 'prd_info.csv')
)
SELECT prd_id, cat_id, number AS prd_key, prd_nm,
       coalesce(CASE WHEN cost_number > -2147483648 AND cost_number < 2147483648
                     THEN CAST(trunc(cost_number) AS INTEGER) END, 0) AS prd_cost,
       prd_line, prd_start_dt,
       lead(prd_start_dt) OVER (PARTITION BY raw_key
                                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST,
                                         number NULLS FIRST, prd_nm NULLS FIRST,
                                         coalesce(CASE WHEN cost_number > -2147483648 AND cost_number < 2147483648
                                                       THEN CAST(trunc(cost_number) AS INTEGER) END, 0) NULLS FIRST,
                                         prd_line NULLS FIRST, dwh_create_date NULLS FIRST) - 1 AS prd_end_dt,
       dwh_create_date
FROM parsed
