WITH t AS (
    SELECT 'crm_cust_info' AS table_name, 'cust_info.csv' AS suffix, source_file, loaded_at FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_info.csv', source_file, loaded_at FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sales_details.csv', source_file, loaded_at FROM crm_sales_details
    UNION ALL SELECT 'erp_loc_a101', 'LOC_A101.csv', source_file, loaded_at FROM erp_loc_a101
    UNION ALL SELECT 'erp_cust_az12', 'CUST_AZ12.csv', source_file, loaded_at FROM erp_cust_az12
    UNION ALL SELECT 'erp_px_cat_g1v2', 'PX_CAT_G1V2.csv', source_file, loaded_at FROM erp_px_cat_g1v2
)
SELECT table_name, CAST(CAST(loaded_at AS TIMESTAMP) AS DATE) AS load_date,
       count(DISTINCT source_file) AS files, count(*) AS rows,
       count(*) FILTER (WHERE NOT ends_with(source_file, suffix)) AS ignored_rows,
       count(*) FILTER (WHERE contains(source_file, '_r2_')) AS resent_rows
FROM t
GROUP BY table_name, load_date
