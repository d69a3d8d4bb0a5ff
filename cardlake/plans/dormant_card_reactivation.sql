-- Card uses at least fourteen days after the card's previous transaction.
WITH fact AS (
  SELECT trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date,
         CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt, card_num, oper_type, oper_result, terminal,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date
  FROM txn_feed
  WHERE regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?'))
SELECT card_num, trans_id, trans_date, prev_trans_date,
       CAST(floor(epoch(trans_date - prev_trans_date) / 86400) AS INTEGER) AS gap_days
FROM fact JOIN (SELECT *, lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS prev_trans_date
                FROM (SELECT DISTINCT card_num, trans_date FROM fact WHERE card_num IS NOT NULL))
          USING (card_num, trans_date)
WHERE trans_date >= prev_trans_date + INTERVAL 14 DAY
