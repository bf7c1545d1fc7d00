-- Lists every pair of connected accounts, so it suits small clusters only.
-- uses: stg_customers, stg_clickstream
WITH RECURSIVE traits AS (
    SELECT customer_id, 'email' AS kind, nullif(email, '') AS trait FROM stg_customers
    UNION
    SELECT customer_id, 'session', nullif(session_id, '') FROM stg_clickstream
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.customer_id AS near, other.customer_id AS far
    FROM traits AS one JOIN traits AS other USING (kind, trait)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM traits
    UNION
    SELECT customer_id, far FROM reach JOIN links ON near = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
