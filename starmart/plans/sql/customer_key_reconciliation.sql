WITH cust AS (
    SELECT CASE WHEN regexp_matches(trim(cst_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(cst_id) AS INTEGER) END AS cst_id,
           replace(cst_key, '-', '') AS cst_key,
           trim(cst_firstname) AS cst_firstname,
           trim(cst_lastname) AS cst_lastname,
           CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
               AS cst_marital_status,
           CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           CASE WHEN regexp_matches(trim(cst_create_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(trim(cst_create_date) AS DATE) END AS cst_create_date,
           CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
    FROM crm_cust_info
    WHERE ends_with(source_file, 'cust_info.csv')
), demo AS (
    SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
           CASE WHEN regexp_matches(trim(bdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     AND TRY_CAST(trim(bdate) AS DATE) <= DATE '2026-01-01'
                THEN TRY_CAST(trim(bdate) AS DATE) END AS bdate,
           CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
           CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
    FROM erp_cust_az12
    WHERE ends_with(source_file, 'CUST_AZ12.csv')
), loc AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
                WHEN trim(cntry) = 'DE' THEN 'Germany'
                WHEN trim(cntry) IN ('US', 'USA') THEN 'United States'
                ELSE trim(cntry) END AS cntry,
           CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
    FROM erp_loc_a101
    WHERE ends_with(source_file, 'LOC_A101.csv')
), crm AS (SELECT DISTINCT cst_key AS cid FROM cust WHERE cst_key IS NOT NULL)
SELECT 'erp_cust_az12' AS source, cid, count(*) AS rows, contains(cid, '-') AS hyphenated
FROM demo WHERE cid IS NOT NULL AND cid NOT IN (SELECT cid FROM crm) GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*), contains(cid, '-')
FROM loc WHERE cid IS NOT NULL AND cid NOT IN (SELECT cid FROM crm) GROUP BY cid
