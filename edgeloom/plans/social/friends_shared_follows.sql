WITH friends AS (SELECT DISTINCT src, dst FROM relationships WHERE relationship = 'friend'),
follows AS (SELECT DISTINCT src, dst FROM relationships WHERE relationship = 'follow' AND src != dst)
SELECT a.id AS a_id, b.id AS b_id, c.id AS followed_id, c.age AS followed_age
FROM friends ab JOIN friends ba ON ba.src = ab.dst AND ba.dst = ab.src
JOIN follows ac ON ac.src = ab.src JOIN follows bc ON bc.src = ab.dst AND bc.dst = ac.dst
JOIN people a ON a.id = ab.src JOIN people b ON b.id = ab.dst JOIN people c ON c.id = ac.dst
WHERE a.id < b.id AND c.age > 30
    AND NOT EXISTS (SELECT 1 FROM relationships back WHERE back.src = c.id AND back.dst IN (a.id, b.id))
