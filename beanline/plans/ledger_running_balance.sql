-- Running balance per item after every movement (IN adds, OUT subtracts, other kinds add nothing).
SELECT id, itemId, transactionDate, upper(regexp_replace(movementType, '^\s+|\s+$', '', 'g')) AS movement, quantity,
       CAST(sum(CASE upper(regexp_replace(movementType, '^\s+|\s+$', '', 'g')) WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END)
            OVER (PARTITION BY itemId ORDER BY transactionDate, importSortOrder NULLS LAST, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 4)) AS balance
FROM ledger_moves
