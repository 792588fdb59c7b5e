"""edulake: Spark jobs that turn raw public education statistics into analysis-ready tables.

The package ingests census microdata, worksheet cells, statistical-API responses and
archive listings; aligns yearly layouts; fills and decodes coded answers; bands ages;
reshapes wide indicators into long form; checks row counts and nulls; and publishes
bronze, silver and gold layer tables plus catalog tables for reporting tools.

Sub-packages:

* ``functions`` - column expressions (lenient casts, age bands, rounding, decoding).
* ``operators`` - DataFrame-to-DataFrame steps (projection, alignment, fills, checks).
* ``sources`` - readers for raw tables, delimited shards, payloads, sheets, archives.
* ``sinks`` - layer tables and catalog publishing.
* ``plans`` - the end-to-end jobs and the analysis queries built on them.
* ``streaming`` - incremental versions of the ingestion jobs.
* ``datasets`` - what each census dataset looks like: columns, renames, defaults.
* ``lake`` - where layer tables live (``spark.edulake.root``) and the catalog database.
* ``sql`` - loading the plain-SQL statements kept beside the queries.
"""

__version__ = "0.1.0"
