-- Accounts of the last dump by month of expiry.
SELECT CAST(date_trunc('month', valid_to) AS DATE) AS month, count(*) AS n_accounts,
       count(DISTINCT client) AS n_clients
FROM account_snap WHERE snapshot_dt = (SELECT max(snapshot_dt) FROM account_snap)
GROUP BY 1
