SELECT CAST(d AS DATE) AS date
FROM (SELECT min(CAST(ts AS DATE)) AS s, max(CAST(ts AS DATE)) AS e FROM tickets WHERE ts IS NOT NULL) b,
     generate_series(CAST(b.s AS TIMESTAMP), CAST(b.e AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
