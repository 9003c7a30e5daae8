-- uses: request_probabilities
SELECT make_timestamp(epoch_us(requested_at))::DATE AS event_day, count(*) AS n_requests,
    count(*) FILTER (p IS NULL) AS n_rejected, count(*) FILTER (p > 0.7) AS high_risk,
    count(*) FILTER (p > 0.5 AND p <= 0.7) AS medium_risk, count(*) FILTER (p <= 0.5) AS low_risk,
    avg(p) AS mean_p
FROM request_probabilities GROUP BY ALL
