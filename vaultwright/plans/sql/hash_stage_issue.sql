-- Typed tickets opened in 2015 with user and service keys, the issue link key, the
-- ticket fingerprint and load metadata.
WITH typed AS (
    SELECT CAST(trim(user_id) AS INTEGER) AS user_id, start_time, end_time, title, description, service
    FROM stg_issue
    WHERE year(start_time) = 2015
),
keyed AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, service AS service_key FROM typed
)
SELECT user_id, start_time, end_time, title, description, service,
       user_key, md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
       service_key, md5(coalesce(length(service_key) || ':' || service_key, '~')) AS service_pk,
       md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' ||
           coalesce(length(service_key) || ':' || service_key, '~')) AS issue_pk,
       md5(coalesce(length(strftime(start_time, '%Y-%m-%d %H:%M:%S.%f')) || ':' || strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), '~') || ';' ||
           coalesce(length(strftime(end_time, '%Y-%m-%d %H:%M:%S.%f')) || ':' || strftime(end_time, '%Y-%m-%d %H:%M:%S.%f'), '~') || ';' ||
           coalesce(length(title) || ':' || title, '~') || ';' ||
           coalesce(length(description) || ':' || description, '~')) AS issue_hashdiff,
       start_time AS effective_from,
       TIMESTAMP '2015-01-01 00:00:00' AS load_date,
       'issue' AS record_source
FROM keyed
