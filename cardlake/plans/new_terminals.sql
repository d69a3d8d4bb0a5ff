-- Terminals listed for the first time, with the day their history starts.
WITH d AS (
  SELECT terminal_id,
         min(CAST(strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE)) AS batch_date
  FROM terminal_feed GROUP BY terminal_id)
SELECT batch_date, terminal_id, CAST(batch_date AS TIMESTAMP) + INTERVAL 1 DAY AS effective_from FROM d
