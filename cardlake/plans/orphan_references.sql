-- Per dump day: accounts naming a client absent that day, cards naming an absent account.
SELECT a.snapshot_dt, 'account_client' AS kind, a.account AS key_value, a.client AS missing_ref
FROM account_snap a
WHERE a.client IS NULL OR NOT EXISTS (
  SELECT 1 FROM client_snap c WHERE c.client_id = a.client AND c.snapshot_dt = a.snapshot_dt)
UNION ALL
SELECT k.snapshot_dt, 'card_account', k.card_num, k.account
FROM card_snap k
WHERE k.account IS NULL OR NOT EXISTS (
  SELECT 1 FROM account_snap a WHERE a.account = k.account AND a.snapshot_dt = k.snapshot_dt)
