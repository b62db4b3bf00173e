-- Every distinct (profile, VIP flag, registration time) of the loaded registration years.
SELECT DISTINCT user_id, legal_type, district, billing_mode, is_vip, registered_at,
       CAST(year(registered_at) AS INTEGER) AS registration_year
FROM mdm_user
WHERE year(registered_at) BETWEEN 2010 AND 2017
