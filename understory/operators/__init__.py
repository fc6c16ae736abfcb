"""DataFrame-in, DataFrame-out building blocks.

The operators share three schemas:

* points: ``features array<double>``, plus a unique sortable ``id`` where rows need a key
* centers: ``cluster_id``, ``center array<double>``
* leaders: ``canopy_id``, ``center array<double>``

Unless an operator documents otherwise, vectors must contain ``width`` finite numbers, and other
columns are passed through.
"""
