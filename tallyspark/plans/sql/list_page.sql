-- accounts, offset 0, limit 100
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS row_number, id FROM accounts ORDER BY id LIMIT 100
