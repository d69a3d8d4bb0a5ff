-- The hundred cards with the largest successful amount, ties by card number.
WITH fact AS (
  SELECT trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date,
         CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt, card_num, oper_type, oper_result, terminal,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date
  FROM txn_feed
  WHERE regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?'))
SELECT CAST(rank AS INTEGER) AS rank, card_num, total_amt, n_tx FROM (
  SELECT card_num, total_amt, n_tx, row_number() OVER (ORDER BY total_amt DESC, card_num ASC) AS rank
  FROM (SELECT card_num, CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt, count(*) AS n_tx
        FROM fact WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL GROUP BY 1))
WHERE rank <= 100
