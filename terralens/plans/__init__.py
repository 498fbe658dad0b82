"""Country jobs built from the operators.

- ``build``: the flat and typed country tables from the decoded feeds.
- ``warehouse``: questions asked of the warehouse table.
- ``runs``: per-run feed-quality reports.
- ``typed``: per-run questions on the typed table.
- ``loads``: catalog and relational loads, and the whole job from raw responses.
- ``territories``: territories followed across runs by the keyed feed.
- ``recommend``: destination recommendations from traveller preferences.

The ``.sql`` files beside these modules state each job's result in DuckDB SQL.
"""
