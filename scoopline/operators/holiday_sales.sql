-- needs: _distinct_tickets, date_spine, holiday_calendar
WITH d AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n, sum(total) AS s FROM _distinct_tickets WHERE ts IS NOT NULL GROUP BY 1)
SELECT h.holiday, CAST(count(*) AS BIGINT) AS days,
       round_even(CAST(coalesce(sum(d.s), 0) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_daily_revenue,
       round_even(sum(d.n) / count(*) * 100, 0) / 100 AS avg_daily_tickets
FROM d JOIN holiday_calendar h ON h.date = d.date GROUP BY h.holiday
