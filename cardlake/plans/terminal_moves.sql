-- Terminals whose city or address differs from the previous snapshot listing them.
WITH t AS (
  SELECT terminal_id,
         CAST(strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y') AS DATE) AS d,
         terminal_city, terminal_address
  FROM terminal_feed),
one AS (
  SELECT terminal_id, d, terminal_city, terminal_address FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id, d
                                 ORDER BY terminal_city ASC NULLS FIRST, terminal_address ASC NULLS FIRST) AS rn
    FROM t) WHERE rn = 1),
l AS (
  SELECT *, lag(terminal_city) OVER w AS old_city, lag(terminal_address) OVER w AS old_address,
         lag(d) OVER w AS prev_d
  FROM one WINDOW w AS (PARTITION BY terminal_id ORDER BY d))
SELECT terminal_id, d AS batch_date, old_city, terminal_city AS new_city, old_address,
       terminal_address AS new_address, terminal_city IS DISTINCT FROM old_city AS city_changed
FROM l
WHERE prev_d IS NOT NULL
  AND (terminal_city IS DISTINCT FROM old_city OR terminal_address IS DISTINCT FROM old_address)
