-- Per item and day of the range: opening, in, out, closing.
WITH m AS (SELECT itemId, transactionDate AS d, upper(regexp_replace(movementType, '^\s+|\s+$', '', 'g')) AS mv, quantity FROM ledger_moves),
items AS (SELECT DISTINCT itemId FROM m),
days AS (SELECT CAST(unnest(generate_series(DATE '${start_date}', DATE '${end_date}', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT i.itemId, days.day,
             coalesce((SELECT sum(CASE mv WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END) FROM m
                       WHERE m.itemId = i.itemId AND m.d < days.day), 0) AS opening,
             coalesce((SELECT sum(quantity) FROM m WHERE m.itemId = i.itemId AND m.d = days.day AND mv = 'IN'), 0) AS qty_in,
             coalesce((SELECT sum(quantity) FROM m WHERE m.itemId = i.itemId AND m.d = days.day AND mv = 'OUT'), 0) AS qty_out
      FROM items i CROSS JOIN days)
SELECT itemId, day, CAST(opening AS DECIMAL(28, 4)) AS opening, CAST(qty_in AS DECIMAL(28, 4)) AS qty_in,
       CAST(qty_out AS DECIMAL(28, 4)) AS qty_out, CAST(opening + qty_in - qty_out AS DECIMAL(28, 4)) AS closing
FROM g
