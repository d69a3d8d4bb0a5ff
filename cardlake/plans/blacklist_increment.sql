-- Per workbook, entries newer than the largest entry date of earlier workbooks.
WITH rows AS (
  SELECT CAST(strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS batch_date,
         entry_dt, passport_num
  FROM blacklist_feed),
per_day AS (SELECT batch_date, max(entry_dt) AS m FROM rows GROUP BY batch_date),
marks AS (
  SELECT batch_date, max(m) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM per_day)
SELECT r.batch_date, r.entry_dt, r.passport_num
FROM rows r JOIN marks USING (batch_date)
WHERE wm IS NULL OR r.entry_dt > wm
