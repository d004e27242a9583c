WITH sends AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER same_body AS pause
    FROM (SELECT DISTINCT * FROM insert_requests WHERE body IS NOT NULL)
    WINDOW same_body AS (PARTITION BY body ORDER BY received_at, request_id)
), bursts AS (
    SELECT *, count(*) FILTER (pause > 600 * 1000000) OVER same_body AS burst
    FROM sends
    WINDOW same_body AS (PARTITION BY body ORDER BY received_at, request_id)
)
SELECT min(request_id) AS request_id, min(received_at) AS first_received,
       max(received_at) AS last_received, count(*) AS attempts
FROM bursts
GROUP BY body, burst
