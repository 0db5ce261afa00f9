-- needs: enriched_sales
WITH e AS (SELECT * FROM enriched_sales WHERE ts IS NOT NULL),
nd AS (SELECT count(DISTINCT CAST(ts AS DATE)) AS d FROM e),
hrs AS (SELECT hour, count(*) AS n FROM e GROUP BY hour),
s AS (SELECT *, CASE shift WHEN 'Matutino' THEN 8 WHEN 'Vespertino' THEN 14 WHEN 'Nocturno' THEN 20 ELSE 0 END AS sh,
                CASE shift WHEN 'Matutino' THEN 14 WHEN 'Vespertino' THEN 20 WHEN 'Nocturno' THEN 24 ELSE 8 END AS eh
      FROM shifts),
per AS (SELECT DISTINCT s.shift, s.sh, s.eh FROM s),
pt AS (SELECT per.shift, coalesce(round_even(coalesce(sum(hrs.n), 0) / any_value(nd.d) * 100, 0) / 100, 0.0) AS avg_t
       FROM per LEFT JOIN hrs ON hrs.hour >= per.sh AND hrs.hour < per.eh, nd GROUP BY per.shift)
SELECT s.date, s.shift, CAST(s.sh AS INTEGER) AS start_hour, CAST(s.eh AS INTEGER) AS end_hour, s.employees,
       CAST(s.hourly_cost AS DOUBLE) AS hourly_cost,
       round_even(CAST(s.hourly_cost * (s.eh - s.sh) * s.employees AS DOUBLE) * 100, 0) / 100 AS shift_cost,
       coalesce(pt.avg_t, 0.0) AS avg_tickets_shift,
       CASE WHEN s.employees IS NULL THEN NULL WHEN s.employees = 0 THEN 0.0
            ELSE round_even(coalesce(pt.avg_t, 0.0) / s.employees * 100, 0) / 100 END AS tickets_per_employee
FROM s LEFT JOIN pt ON pt.shift = s.shift
