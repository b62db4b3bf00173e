-- Rows the 2015 load adds: the distinct master-data profiles dated 2015 (a profile's fingerprint holds its registration time,
-- so no earlier load can hold it).
WITH typed AS (
    SELECT DISTINCT user_id, legal_type, district, billing_mode, is_vip, registered_at
    FROM mdm_user
    WHERE year(registered_at) = 2015
),
texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, CAST(is_vip AS VARCHAR) AS vip_text, strftime(registered_at, '%Y-%m-%d %H:%M:%S.%f') AS registered_text FROM typed)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(legal_type) || ':' || legal_type, '~') || ';' || coalesce(length(district) || ':' || district, '~') || ';' || coalesce(length(billing_mode) || ':' || billing_mode, '~')) AS mdm_pk,
       user_id, legal_type, district, billing_mode, is_vip, registered_at,
       registered_at AS effective_from,
       make_timestamp(year(registered_at), 1, 1, 0, 0, 0) AS load_date,
       md5(coalesce(length(vip_text) || ':' || vip_text, '~') || ';' || coalesce(length(registered_text) || ':' || registered_text, '~')) AS mdm_hashdiff,
       'mdm' AS record_source
FROM texts
