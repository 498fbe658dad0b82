-- Reference SQL (DuckDB): one row per element of the accepted run feeds, in document order.
WITH {{decoded_elements}}
SELECT run_id, feed, pos, request_no, response_id, element FROM decoded
