-- Cards whose account differs from the previous dump listing them.
WITH c AS (
  SELECT rtrim(card_num) AS card_num, account, snapshot_dt,
         lag(account) OVER w AS old_account, lag(snapshot_dt) OVER w AS prev_dt
  FROM card_snap WINDOW w AS (PARTITION BY rtrim(card_num) ORDER BY snapshot_dt))
SELECT c.card_num, c.snapshot_dt, c.old_account, c.account AS new_account,
       CASE WHEN o.account IS NOT NULL AND n.account IS NOT NULL
            THEN o.client IS NOT DISTINCT FROM n.client END AS same_client
FROM c
LEFT JOIN account_snap o ON o.account = c.old_account AND o.snapshot_dt = c.snapshot_dt
LEFT JOIN account_snap n ON n.account = c.account AND n.snapshot_dt = c.snapshot_dt
WHERE c.prev_dt IS NOT NULL AND c.account IS DISTINCT FROM c.old_account
