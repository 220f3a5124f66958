-- uses: quotes, entries
WITH RECURSIVE chains AS (
    SELECT symbol, symbol AS member, [symbol] AS visited FROM entries WHERE proxy_symbol IS NOT NULL
    UNION ALL
    SELECT c.symbol, e.proxy_symbol, list_append(visited, e.proxy_symbol)
    FROM chains c JOIN entries e ON e.symbol = c.member
    WHERE NOT list_contains(visited, e.proxy_symbol)
)
SELECT c.symbol, quote_date, close_price, member AS source_symbol, len(visited)::INT - 1 AS hops
FROM chains c JOIN quotes q ON q.symbol = c.member
QUALIFY row_number() OVER (PARTITION BY c.symbol, quote_date ORDER BY hops) = 1
