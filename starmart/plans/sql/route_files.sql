SELECT file_name,
       CASE WHEN contains('/' || file_name, '/_checkpoints/') THEN NULL
            WHEN ends_with(file_name, 'cust_info.csv') THEN 'cust_info'
            WHEN ends_with(file_name, 'prd_info.csv') THEN 'prd_info'
            WHEN ends_with(file_name, 'sales_details.csv') THEN 'sales_details'
            WHEN ends_with(file_name, 'LOC_A101.csv') THEN 'LOC_A101'
            WHEN ends_with(file_name, 'CUST_AZ12.csv') THEN 'CUST_AZ12'
            WHEN ends_with(file_name, 'PX_CAT_G1V2.csv') THEN 'PX_CAT_G1V2' END AS feed,
       count(*) AS lines
FROM landing_lines
GROUP BY file_name
