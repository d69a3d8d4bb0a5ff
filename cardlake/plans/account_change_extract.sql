-- Per dump day, accounts whose change stamp is above the largest stamp taken on earlier days.
WITH rows AS (SELECT *, coalesce(update_dt, create_dt) AS change_ts FROM account_snap),
per_day AS (SELECT snapshot_dt, max(change_ts) AS m FROM rows GROUP BY snapshot_dt),
marks AS (SELECT snapshot_dt, max(m) OVER (ORDER BY snapshot_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM per_day)
SELECT r.snapshot_dt AS batch_date, r.account AS account_num, r.valid_to, r.client, r.create_dt, r.update_dt
FROM rows r JOIN marks USING (snapshot_dt)
WHERE r.change_ts IS NOT NULL AND (wm IS NULL OR r.change_ts > wm)
