"""End-to-end jobs and the queries built on them.

Every public query here is a function ``(spark, data_dir) -> DataFrame`` over the raw
tables in ``data_dir``.

* ``school_teachers``, ``higher_ed``, ``workbooks``, ``survey`` - the gold jobs and
  their single-step queries; ``job`` runs them with a progress journal.
* ``refresh`` - all gold jobs at once, and the rerun and restart checks.
* ``ingest`` - delimited shard and vintage files read by header name.
* ``storage`` - layer round trips, batch appends, catalog publishing, landing listings.
* ``conversions`` - each lenient conversion applied to the values found in the tables.
* ``reports`` - data-quality and dashboard reports, and sketch estimates.
* ``dropout`` - the model of enrollments that end with the student leaving.

Plain-SQL statements of what many queries return sit beside them as ``.sql`` files.
"""
