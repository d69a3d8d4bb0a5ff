-- Batch clock of each transaction file and its earliest valid transaction.
WITH t AS (
  SELECT file_name,
         CAST(strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date,
         CASE WHEN regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?')
              THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS valid_ts
  FROM txn_feed)
SELECT file_name, batch_date,
       CAST(batch_date AS TIMESTAMP) AS batch_ts,
       CAST(batch_date AS TIMESTAMP) - INTERVAL 1 DAY AS prev_ts,
       strftime(batch_date, '%d%m%Y') AS batch_tag,
       min(valid_ts) AS first_trans_date,
       count(valid_ts) AS n_valid
FROM t GROUP BY file_name, batch_date
