-- Accounts with at least 500 of 2,500 credits left, in the order they are tried.
SELECT address, owner, usage,
       ROW_NUMBER() OVER (ORDER BY owner DESC NULLS FIRST, address) AS position
FROM api_accounts WHERE 2500 - usage >= 500
