-- Stock per item from movements dated on or before the date.
WITH m AS (SELECT itemId, transactionDate AS d, upper(regexp_replace(movementType, '^\s+|\s+$', '', 'g')) AS mv, quantity FROM ledger_moves)
SELECT itemId,
       CAST(coalesce(sum(CASE mv WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END) FILTER (WHERE d <= DATE '${as_of_date}'), 0) AS DECIMAL(28, 4)) AS stock,
       count(*) FILTER (WHERE d <= DATE '${as_of_date}') AS movements,
       max(d) FILTER (WHERE d <= DATE '${as_of_date}') AS last_movement,
       coalesce(sum(CASE mv WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END) FILTER (WHERE d <= DATE '${as_of_date}'), 0) < 0 AS negative
FROM m GROUP BY itemId
