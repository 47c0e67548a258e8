SELECT id, trim(cat) AS cat, trim(subcat) AS subcat, trim(maintenance) AS maintenance,
       CAST(loaded_at AS TIMESTAMP) AS dwh_create_date
FROM erp_px_cat_g1v2
WHERE ends_with(source_file, 'PX_CAT_G1V2.csv')
