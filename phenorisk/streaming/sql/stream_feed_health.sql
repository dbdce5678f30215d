-- Deliveries, payloads and fetches per station and hour.
WITH fetches AS (
    SELECT p.station_id, p.fetched_at, count(*) AS deliveries, count(DISTINCT payload_id) AS payloads,
        count(DISTINCT payload_id) FILTER (reason IS NOT NULL) AS unusable,
        count(DISTINCT p.request_group) FILTER (reason IS NULL AND p.request_group IN ('T+TS', 'Hr', 'P+Rg', 'VV')) = 4
            AS complete
    FROM weather_payloads AS p JOIN $station_replies USING (payload_id)
    GROUP BY ALL
)
SELECT station_id, date_trunc('hour', fetched_at) AS hour_start, sum(deliveries)::BIGINT AS deliveries,
    sum(payloads)::BIGINT AS payloads, sum(unusable)::BIGINT AS unusable, count(*) AS fetches,
    count(*) FILTER (complete) AS complete_fetches
FROM fetches
GROUP BY ALL
