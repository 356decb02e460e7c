-- A reading with a negative age was taken after January 31.
SELECT record_id, ndvi_age_days, ndwi_age_days, vv_db_age_days, vh_db_age_days
FROM dataset
WHERE least(ndvi_age_days, ndwi_age_days, vv_db_age_days, vh_db_age_days) < 0
