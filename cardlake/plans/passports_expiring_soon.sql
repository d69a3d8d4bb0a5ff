-- Clients of the last dump whose passport has expired or expires within ninety days of the next midnight.
WITH last AS (SELECT * FROM client_snap WHERE snapshot_dt = (SELECT max(snapshot_dt) FROM client_snap)),
r AS (SELECT *, CAST(snapshot_dt + INTERVAL 1 DAY AS TIMESTAMP) AS ref FROM last WHERE passport_valid_to IS NOT NULL)
SELECT client_id, passport_num, passport_valid_to,
       CASE WHEN passport_valid_to < ref THEN 'expired' ELSE 'expiring' END AS status,
       CAST(floor(epoch(passport_valid_to - ref) / 86400) AS INTEGER) AS days_left
FROM r WHERE passport_valid_to < ref + INTERVAL 90 DAY
