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
