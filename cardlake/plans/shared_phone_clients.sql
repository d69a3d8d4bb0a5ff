-- Phones held by at least two clients of the last dump, with the sorted client ids.
SELECT phone, count(DISTINCT client_id) AS n_clients, list_sort(list(DISTINCT client_id)) AS client_ids
FROM client_snap
WHERE snapshot_dt = (SELECT max(snapshot_dt) FROM client_snap) AND phone IS NOT NULL
GROUP BY phone HAVING count(DISTINCT client_id) >= 2
