-- The nine features over the snapshots from second 300 on, from the per-snapshot values.
WITH r AS ({returns}), p AS ({prices})
SELECT r.stock_id, r.time_id,
  sqrt(coalesce(sum(r.log_return1 ^ 2), 0)) AS log_return1,
  avg(p.bas) AS bas,
  sqrt(coalesce(sum(r.log_return2 ^ 2), 0)) AS log_return2,
  sqrt(coalesce(sum(r.log_return_bid_price1 ^ 2), 0)) AS log_return_bid_price1,
  sqrt(coalesce(sum(r.log_return_ask_price1 ^ 2), 0)) AS log_return_ask_price1,
  sqrt(coalesce(sum(r.log_return_bid_size1 ^ 2), 0)) AS log_return_bid_size1,
  sqrt(coalesce(sum(r.log_return_ask_size1 ^ 2), 0)) AS log_return_ask_size1,
  sqrt(coalesce(sum(p.log_ask_1_div_bid_1 ^ 2), 0)) AS log_ask_1_div_bid_1,
  sqrt(coalesce(sum(p.log_ask_1_div_bid_1_size ^ 2), 0)) AS log_ask_1_div_bid_1_size
FROM r JOIN p USING (seq)
WHERE r.seconds_in_bucket >= 300
GROUP BY r.stock_id, r.time_id
