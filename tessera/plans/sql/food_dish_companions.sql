WITH held AS (
    SELECT DISTINCT order_id, item FROM order_items WHERE item IN (SELECT object_id FROM dishes)),
orders AS (SELECT item, count(*) AS n FROM held GROUP BY item),
pairs AS (
    SELECT x.item, y.item AS companion, count(*) AS together
    FROM held x JOIN held y ON x.order_id = y.order_id AND x.item <> y.item GROUP BY ALL),
shares AS (
    SELECT p.*, a.n + b.n - together AS either
    FROM pairs p JOIN orders a ON a.item = p.item JOIN orders b ON b.item = companion)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY together::hugeint * 1000000000000000000 // either DESC, companion)::int AS rank,
    companion, together, together / either AS share
FROM shares QUALIFY rank <= 3
