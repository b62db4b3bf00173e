-- Payment documents delivered with two or more distinct amounts (NULL counts as one).
WITH per_amount AS (
    SELECT pay_doc_num, sum, count(*) AS n FROM stg_payment GROUP BY pay_doc_num, sum
)
SELECT pay_doc_num, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS amounts,
       min(sum) AS min_sum, max(sum) AS max_sum
FROM per_amount
GROUP BY pay_doc_num
HAVING count(*) >= 2
