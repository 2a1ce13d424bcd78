"""DataFrame -> DataFrame building blocks of the loads.

* ``cleaning``   - raw event text to typed staging rows, one narrow projection.
* ``selection``  - deterministic choice of one row per key (partial aggregate, nulls last).
* ``dimensions`` - insert-only dimension members, first batch fixes attributes.
* ``facts``      - one fact per unseen event id, computed keys, calendar lookup.
* ``loading``    - plan and apply the five inserts of a load, set-wise over many batches.
* ``pipeline``   - one batch, payload files, a fetch replay, the calendar fill.
"""
