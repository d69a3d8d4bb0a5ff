-- Hours from a card's creation in the source to its first transaction.
WITH fact AS (
  SELECT trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date,
         CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt, card_num, oper_type, oper_result, terminal,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date
  FROM txn_feed
  WHERE regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?'))
SELECT c.card_num, c.first_seen, c.create_dt, f.first_trans_date,
       epoch(f.first_trans_date - c.create_dt) / 3600.0 AS hours_to_first_use
FROM (SELECT rtrim(card_num) AS card_num, min(snapshot_dt) AS first_seen, arg_min_null(create_dt, snapshot_dt) AS create_dt
      FROM card_snap GROUP BY 1) c
LEFT JOIN (SELECT card_num, min(trans_date) AS first_trans_date FROM fact GROUP BY 1) f USING (card_num)
