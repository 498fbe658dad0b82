"""Structured Streaming jobs over landed feed records and raw responses.

- ``feeds.stream_feed_dedup``: first delivery and delivery count per run position.
- ``feeds.stream_landing_lag``: records, late records and largest delay per run and feed.
- ``feeds.stream_country_build``: the flat country table, rebuilt for the runs each batch touches.
- ``responses.stream_response_decode``: decoded elements of the accepted run feeds.

``feeds.stream_current_territories`` keeps the newest record of each territory.
Writes are restart-safe (``versioned``), and each stream has a ``read_*``
function for the current result.
"""
