WITH t AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS d_all,
           (SELECT count(*) FROM (SELECT DISTINCT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status,
                                  cst_gndr, cst_create_date FROM crm_cust_info)) AS d_src
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info)),
           (SELECT count(*) FROM (SELECT DISTINCT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
                                  prd_end_dt FROM crm_prd_info))
    FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)),
           (SELECT count(*) FROM (SELECT DISTINCT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                  sls_due_dt, sls_sales, sls_quantity, sls_price FROM crm_sales_details))
    FROM crm_sales_details
    UNION ALL
    SELECT 'erp_loc_a101', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101)),
           (SELECT count(*) FROM (SELECT DISTINCT cid, cntry FROM erp_loc_a101))
    FROM erp_loc_a101
    UNION ALL
    SELECT 'erp_cust_az12', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12)),
           (SELECT count(*) FROM (SELECT DISTINCT cid, bdate, gen FROM erp_cust_az12))
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_px_cat_g1v2', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2)),
           (SELECT count(*) FROM (SELECT DISTINCT id, cat, subcat, maintenance FROM erp_px_cat_g1v2))
    FROM erp_px_cat_g1v2
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(rows - d_all AS BIGINT) AS exact_repeats,
       CAST(rows - d_src AS BIGINT) AS content_repeats
FROM t
