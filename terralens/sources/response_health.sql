-- Reference SQL (DuckDB): per run feed, responses, errors, invalid bodies, pages, decoded elements, rejected.
WITH {{decoded_elements}},
counts AS (SELECT run_id, feed, count(*) AS n FROM decoded GROUP BY ALL)
SELECT s.run_id, s.feed, s.responses, s.error_responses, s.invalid_bodies, s.pages,
       CAST(coalesce(c.n, 0) AS BIGINT) AS elements, s.rejected
FROM run_feed_status s LEFT JOIN counts c ON s.run_id = c.run_id AND s.feed = c.feed
