-- Rows the 2015 load adds: the distinct typed tickets dated 2015 (a ticket's fingerprint holds its opening time,
-- so no earlier load can hold it).
WITH typed AS (
    SELECT DISTINCT CAST(trim(user_id) AS INTEGER) AS user_id, service, start_time, end_time, title, description
    FROM stg_issue
    WHERE year(start_time) = 2015
),
texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, strftime(start_time, '%Y-%m-%d %H:%M:%S.%f') AS start_text, strftime(end_time, '%Y-%m-%d %H:%M:%S.%f') AS end_text FROM typed)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(service) || ':' || service, '~')) AS issue_pk,
       user_id, service, start_time, end_time, title, description,
       start_time AS effective_from,
       make_timestamp(year(start_time), 1, 1, 0, 0, 0) AS load_date,
       md5(coalesce(length(start_text) || ':' || start_text, '~') || ';' || coalesce(length(end_text) || ':' || end_text, '~') || ';' || coalesce(length(title) || ':' || title, '~') || ';' || coalesce(length(description) || ':' || description, '~')) AS issue_hashdiff,
       'issue' AS record_source
FROM texts
