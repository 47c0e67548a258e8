WITH s AS (
    SELECT sls_ord_num, sls_prd_key,
           CASE WHEN regexp_matches(trim(sls_cust_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(sls_cust_id) AS INTEGER) END
               AS cust,
           CASE WHEN regexp_matches(sls_order_dt, '^[0-9]{8}$') THEN TRY_STRPTIME(sls_order_dt, '%Y%m%d')::DATE END
               AS od,
           CASE WHEN regexp_matches(trim(sls_sales), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_sales) AS DOUBLE) END AS s,
           CASE WHEN regexp_matches(trim(sls_quantity), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_quantity) AS DOUBLE) END AS q,
           CASE WHEN regexp_matches(trim(sls_price), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(sls_price) AS DOUBLE) END AS p
    FROM crm_sales_details
    WHERE ends_with(source_file, 'sales_details.csv') AND sls_ord_num IS NOT NULL
), r AS (
    SELECT *, q * floor(abs(p)) AS e FROM s
)
SELECT sls_ord_num AS order_number,
       count(*) AS lines,
       CAST(sum(CASE WHEN q > -2147483648 AND q < 2147483648 THEN CAST(trunc(q) AS INTEGER) END) AS BIGINT) AS quantity,
       sum(CASE WHEN s IS NULL OR s <= 0 THEN e WHEN e IS NOT NULL AND s <> e THEN e ELSE s END) AS amount,
       min(od) AS order_date,
       min(cust) AS customer_id,
       count(DISTINCT sls_prd_key) AS products
FROM r
GROUP BY sls_ord_num
