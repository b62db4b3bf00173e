-- Master-data rows registered in 2015, unchanged, with their year.
SELECT user_id, legal_type, district, registered_at, billing_mode, is_vip, 2015 AS load_year
FROM mdm_user
WHERE year(registered_at) = 2015
