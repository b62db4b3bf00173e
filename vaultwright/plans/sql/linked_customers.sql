-- Every customer that each customer reaches over shared devices, phones and accounts.
WITH RECURSIVE held AS (
    SELECT DISTINCT 'device' AS kind, device_id AS value, user_id FROM stg_traffic
    UNION ALL
    SELECT DISTINCT 'phone', phone, user_id FROM stg_payment
    UNION ALL
    SELECT DISTINCT 'account', account, user_id FROM stg_payment
),
linked AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b
    FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value
),
reached AS (
    SELECT a, b FROM linked
    UNION
    SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size
FROM reached
WHERE a IS NOT NULL AND b IS NOT NULL
GROUP BY a
HAVING count(*) > 1
