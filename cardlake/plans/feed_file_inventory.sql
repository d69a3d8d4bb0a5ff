-- Rows of the three file feeds per date tag, and which feeds have no file that day.
WITH tagged AS (
  SELECT 'transactions' AS feed, file_name FROM txn_feed
  UNION ALL SELECT 'terminals', file_name FROM terminal_feed
  UNION ALL SELECT 'blacklist', file_name FROM blacklist_feed),
d AS (
  SELECT CAST(strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date, feed
  FROM tagged),
c AS (
  SELECT batch_date,
         count(*) FILTER (WHERE feed = 'transactions') AS n_transactions,
         count(*) FILTER (WHERE feed = 'terminals') AS n_terminals,
         count(*) FILTER (WHERE feed = 'blacklist') AS n_blacklist
  FROM d GROUP BY batch_date)
SELECT batch_date, n_transactions, n_terminals, n_blacklist,
       concat_ws(',', CASE WHEN n_transactions = 0 THEN 'transactions' END,
                      CASE WHEN n_terminals = 0 THEN 'terminals' END,
                      CASE WHEN n_blacklist = 0 THEN 'blacklist' END) AS missing
FROM c
