SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN regexp_matches(trim(bdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 AND TRY_CAST(trim(bdate) AS DATE) <= DATE '2026-01-01'
            THEN TRY_CAST(trim(bdate) AS DATE) END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
FROM erp_cust_az12
WHERE ends_with(source_file, 'CUST_AZ12.csv')
