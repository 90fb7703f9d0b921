-- Mean label of the 10 past times whose volatilities, one per stock, lie nearest to the requested time's.
WITH past AS (
  SELECT CAST(split_part(row_id, '-', 1) AS INT) AS stock_id,
    CAST(split_part(row_id, '-', 2) AS INT) AS time_id, target AS v
  FROM ({naive})
), now AS (
  SELECT CAST(split_part(row_id, '-', 1) AS INT) AS stock_id,
    CAST(split_part(row_id, '-', 2) AS INT) AS time_id, target AS v
  FROM ({naive_test})
), stocks AS (SELECT stock_id FROM past UNION SELECT stock_id FROM now),
past_state AS (
  SELECT m.time_id, s.stock_id, coalesce(p.v, m.v) AS v
  FROM (SELECT time_id, avg(v) AS v FROM past GROUP BY time_id) m CROSS JOIN stocks s
  LEFT JOIN past p ON p.time_id = m.time_id AND p.stock_id = s.stock_id
), now_state AS (
  SELECT m.time_id, s.stock_id, coalesce(p.v, m.v) AS v
  FROM (SELECT time_id, avg(v) AS v FROM now GROUP BY time_id) m CROSS JOIN stocks s
  LEFT JOIN now p ON p.time_id = m.time_id AND p.stock_id = s.stock_id
), apart AS (
  SELECT n.time_id AS asked, p.time_id, round(sqrt(sum((p.v - n.v) * (p.v - n.v))), 12) AS distance
  FROM past_state p JOIN now_state n USING (stock_id) GROUP BY ALL
), asked AS (SELECT DISTINCT row_id, stock_id, time_id FROM test_requests
), near AS (
  SELECT r.row_id, l.target, row_number() OVER (PARTITION BY r.row_id ORDER BY a.distance, a.time_id) AS place
  FROM asked r JOIN apart a ON a.asked = r.time_id
  JOIN (SELECT DISTINCT stock_id, time_id, target FROM train_targets) l
    ON l.stock_id = r.stock_id AND l.time_id = a.time_id
)
SELECT r.row_id, avg(n.target) AS target, count(n.target) AS n_neighbours
FROM asked r LEFT JOIN near n ON n.row_id = r.row_id AND n.place <= 10
GROUP BY r.row_id
