-- Ids on more than one line; versions compare all other fields, null equal to null.
SELECT trans_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS n_versions,
       CASE WHEN count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) = 1
            THEN 'exact' ELSE 'conflict' END AS kind
FROM txn_feed GROUP BY trans_id HAVING count(*) > 1
