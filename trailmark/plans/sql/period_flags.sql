-- with: _crm
WITH d AS (SELECT eday AS event_date, count(*)::BIGINT AS events FROM ce WHERE eday IS NOT NULL GROUP BY 1), r AS (SELECT DATE '2026-06-30' AS a)
SELECT event_date, events,
       (year(a) * 12 + month(a)) - (year(event_date) * 12 + month(event_date)) BETWEEN 0 AND 2 AS in_last_3_months,
       (year(a) * 12 + month(a)) - (year(event_date) * 12 + month(event_date)) BETWEEN 0 AND 5 AS in_last_6_months,
       (year(a) * 12 + month(a)) - (year(event_date) * 12 + month(event_date)) BETWEEN 0 AND 11 AS in_last_12_months,
       year(event_date) = year(a) AND month(event_date) = month(a) AND event_date <= a AS in_mtd,
       year(event_date) = year(a) AND quarter(event_date) = quarter(a) AND event_date <= a AS in_qtd,
       year(event_date) = year(a) AND event_date <= a AS in_ytd
FROM d, r
