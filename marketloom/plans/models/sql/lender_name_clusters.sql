-- Lender names connected by at most one edit, found by comparing every pair.
-- uses: loans_staged
WITH RECURSIVE names AS (
    SELECT lender_name, count(*) AS loans, regexp_replace(upper(lender_name), '[^A-Z0-9]', '', 'g') AS key
    FROM loans_staged WHERE lender_name IS NOT NULL GROUP BY ALL
),
long_keys AS (SELECT DISTINCT key FROM names WHERE len(key) >= 10),
links AS MATERIALIZED (
    SELECT a.key, b.key AS other
    FROM long_keys a JOIN long_keys b ON abs(len(a.key) - len(b.key)) <= 1 AND levenshtein(a.key, b.key) = 1
),
reach(key, reached) AS (
    SELECT key, key FROM names WHERE key <> ''
    UNION
    SELECT reach.key, other FROM reach JOIN links ON links.key = reached
)
SELECT lender_name, loans,
    first(lender_name) OVER (cluster ORDER BY loans DESC, lender_name) AS canonical_name,
    count(*) OVER cluster AS cluster_names, (sum(loans) OVER cluster)::BIGINT AS cluster_loans
FROM names LEFT JOIN (SELECT key, min(reached) AS root FROM reach GROUP BY key) USING (key)
WINDOW cluster AS (PARTITION BY ifnull(root, lender_name))
