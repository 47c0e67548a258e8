WITH c AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
                WHEN trim(cntry) = 'DE' THEN 'Germany'
                WHEN trim(cntry) IN ('US', 'USA') THEN 'United States'
                ELSE trim(cntry) END AS cntry,
           CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
    FROM erp_loc_a101
    WHERE ends_with(source_file, 'LOC_A101.csv') AND cid IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY dwh_create_date DESC, cntry DESC NULLS LAST) AS rn,
           count(DISTINCT cntry) OVER (PARTITION BY cid) - 1 AS changes
    FROM c
)
SELECT cid, cntry, dwh_create_date, CAST(changes AS BIGINT) AS changes FROM ranked WHERE rn = 1
