-- needs: _distinct_tickets
WITH r AS (
  SELECT ticket_id, ts, max(ts) OVER (ORDER BY ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM _distinct_tickets WHERE ts IS NOT NULL),
s AS (SELECT *, CAST(floor((epoch_us(latest) - epoch_us(ts)) / 1000000) AS BIGINT) AS secs FROM r WHERE latest > ts)
SELECT ticket_id, ts, latest AS latest_earlier_sale, secs AS lateness_seconds,
       round_even(secs / 3600.0 * 100, 0) / 100 AS lateness_hours
FROM s
