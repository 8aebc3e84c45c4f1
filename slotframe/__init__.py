"""slotframe: Spark jobs that turn records holding variable-length sets of elements
(particles in a jet, items in an order) into validated, training-ready datasets.

Modules:

* ``slotframe.spec``        -- the feature spec (names, scale kinds, sort key, widths).
* ``slotframe.functions``   -- Column expressions over aligned array columns.
* ``slotframe.operators``   -- DataFrame -> DataFrame operators (checks, audits, scaling,
                               splits, statistics).
* ``slotframe.sources``     -- readers: table folders, file listings, archives, block files,
                               published record shards.
* ``slotframe.plans``       -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``slotframe.streaming``   -- Structured Streaming versions of the incremental jobs.
"""

__all__ = []
