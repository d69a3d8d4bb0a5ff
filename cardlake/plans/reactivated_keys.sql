-- Keys missing from the dumps for one or more days and listed again afterwards.
WITH k AS (
  SELECT 'card' AS dimension, card_num AS key_value, snapshot_dt FROM card_snap
  UNION SELECT 'account', account, snapshot_dt FROM account_snap
  UNION SELECT 'client', client_id, snapshot_dt FROM client_snap),
n AS (SELECT *, lead(snapshot_dt) OVER (PARTITION BY dimension, key_value ORDER BY snapshot_dt) AS back_date FROM k)
SELECT dimension, key_value, CAST(snapshot_dt + INTERVAL 1 DAY AS DATE) AS gone_date, back_date,
       CAST(datediff('day', CAST(snapshot_dt + INTERVAL 1 DAY AS DATE), back_date) AS INTEGER) AS days_gone
FROM n WHERE back_date > snapshot_dt + INTERVAL 1 DAY
