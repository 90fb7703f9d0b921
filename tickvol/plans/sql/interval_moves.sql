SELECT stock_id, time_id, i, v - before AS move FROM (
  SELECT *, lag(v) OVER (PARTITION BY stock_id, time_id ORDER BY i) AS before FROM (
    SELECT k.stock_id, k.time_id, k.i, arg_max(x.lp, (x.s, x.seq)) AS v
    FROM (SELECT stock_id, time_id, unnest(range(10)) AS i FROM (SELECT DISTINCT stock_id, time_id FROM ({rows}))) k
    LEFT JOIN ({rows}) x ON x.stock_id = k.stock_id AND x.time_id = k.time_id AND x.s < 60 * (k.i + 1)
    GROUP BY ALL
  )
) WHERE v IS NOT NULL AND before IS NOT NULL
