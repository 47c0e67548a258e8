WITH routed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(sls_sales), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_sales) AS DOUBLE) END AS s,
           CASE WHEN regexp_matches(trim(sls_quantity), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_quantity) AS DOUBLE) END AS q,
           CASE WHEN regexp_matches(trim(sls_price), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_price) AS DOUBLE) END AS p
    FROM crm_sales_details
    WHERE ends_with(source_file, 'sales_details.csv')
), typed AS (
    SELECT *, q * floor(abs(p)) AS e FROM routed
)
SELECT sls_ord_num,
       sls_prd_key,
       CASE WHEN regexp_matches(trim(sls_cust_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(sls_cust_id) AS INTEGER) END
           AS sls_cust_id,
       CASE WHEN regexp_matches(sls_order_dt, '^[0-9]{8}$') THEN TRY_STRPTIME(sls_order_dt, '%Y%m%d')::DATE END
           AS sls_order_dt,
       CASE WHEN regexp_matches(sls_ship_dt, '^[0-9]{8}$') THEN TRY_STRPTIME(sls_ship_dt, '%Y%m%d')::DATE END
           AS sls_ship_dt,
       CASE WHEN regexp_matches(sls_due_dt, '^[0-9]{8}$') THEN TRY_STRPTIME(sls_due_dt, '%Y%m%d')::DATE END
           AS sls_due_dt,
       CASE WHEN s IS NULL OR s <= 0 THEN e WHEN e IS NOT NULL AND s <> e THEN e ELSE s END AS sls_sales,
       CASE WHEN q > -2147483648 AND q < 2147483648 THEN CAST(trunc(q) AS INTEGER) END AS sls_quantity,
       CASE WHEN p IS NULL OR p <= 0 THEN (CASE WHEN q <> 0 THEN s / q END) ELSE p END AS sls_price,
       CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
FROM typed
