-- Valid lines delivered in a later day's file than their own date.
WITH f AS (
  SELECT trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date, card_num,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date
  FROM txn_feed
  WHERE regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(coalesce(amount, ''), '[0-9]+(,[0-9]{1,2})?'))
SELECT trans_id, trans_date, card_num, batch_date,
       CAST(datediff('day', CAST(trans_date AS DATE), batch_date) AS INTEGER) AS days_late
FROM f
WHERE trans_date IS NOT NULL AND CAST(trans_date AS DATE) < batch_date
