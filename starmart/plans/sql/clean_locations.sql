SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN trim(cntry) = 'DE' THEN 'Germany'
            WHEN trim(cntry) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS cntry,
       CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
FROM erp_loc_a101
WHERE ends_with(source_file, 'LOC_A101.csv')
