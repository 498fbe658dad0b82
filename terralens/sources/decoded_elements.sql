-- Reference SQL (DuckDB): fragment. Valid responses, page winners, run feed status and decoded elements.
meta AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, FALSE) AS valid
  FROM feed_responses
),
run_feed_status AS (
  SELECT run_id, feed, count(*) AS responses,
         count(*) FILTER (WHERE http_status <> 200) AS error_responses,
         count(*) FILTER (WHERE http_status = 200 AND NOT valid) AS invalid_bodies,
         count(DISTINCT request_no) AS pages,
         count(DISTINCT request_no) FILTER (WHERE valid) < max(request_no) + 1 OR min(request_no) < 0 AS rejected
  FROM meta GROUP BY run_id, feed
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, feed, request_no ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM meta WHERE valid) WHERE rn = 1
),
accepted AS (
  SELECT w.* FROM winners w JOIN run_feed_status s ON w.run_id = s.run_id AND w.feed = s.feed WHERE NOT s.rejected
),
elements_raw AS (
  SELECT run_id, feed, request_no, response_id, unnest(json_extract(body, '$[*]')) AS element,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS idx
  FROM accepted
),
decoded AS (
  SELECT run_id, feed,
         CAST(row_number() OVER (PARTITION BY run_id, feed ORDER BY request_no, idx) - 1 AS BIGINT) AS pos,
         request_no, response_id, CAST(element AS VARCHAR) AS element
  FROM elements_raw
)
