-- Every distinct mdm key combination of the loaded years, once, with its first year.
WITH loaded AS (
    SELECT CAST(user_id AS VARCHAR) AS user_key,
           legal_type AS legal_type_key,
           district AS district_key,
           billing_mode AS billing_mode_key,
           CAST(year(registered_at) AS INTEGER) AS y
    FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(legal_type_key) || ':' || legal_type_key, '~') || ';' || coalesce(length(district_key) || ':' || district_key, '~') || ';' || coalesce(length(billing_mode_key) || ':' || billing_mode_key, '~')) AS mdm_pk,
       md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
       md5(coalesce(length(legal_type_key) || ':' || legal_type_key, '~')) AS legal_type_pk,
       md5(coalesce(length(district_key) || ':' || district_key, '~')) AS district_pk,
       md5(coalesce(length(billing_mode_key) || ':' || billing_mode_key, '~')) AS billing_mode_pk,
       user_key, legal_type_key, district_key, billing_mode_key,
       make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'mdm' AS record_source
FROM loaded
GROUP BY user_key, legal_type_key, district_key, billing_mode_key
