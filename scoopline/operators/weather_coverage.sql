-- needs: _distinct_tickets
WITH d AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n FROM _distinct_tickets WHERE ts IS NOT NULL GROUP BY 1)
SELECT d.date, CAST(d.n AS BIGINT) AS tickets,
       CASE WHEN w.date IS NULL THEN 'missing' ELSE 'null_value' END AS reason
FROM d LEFT JOIN weather w ON w.date = d.date
WHERE w.date IS NULL OR w.temperature IS NULL OR w.precipitation IS NULL
