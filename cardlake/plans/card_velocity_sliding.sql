-- Per card and day, the most transactions in any ten-minute span starting at one.
WITH fact AS (
  SELECT trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date,
         CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt, card_num, oper_type, oper_result, terminal,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date
  FROM txn_feed
  WHERE regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?'))
SELECT card_num, CAST(trans_date AS DATE) AS day, max(c) AS max_in_10min, count(*) AS n_tx
FROM (SELECT card_num, trans_date,
             count(*) OVER (PARTITION BY card_num ORDER BY trans_date
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING) AS c
      FROM fact WHERE card_num IS NOT NULL)
GROUP BY 1, 2
