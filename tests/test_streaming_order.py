"""Streaming registries: late, older input never replaces newer input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from edulake.streaming import ingest

LANDING_SCHEMA = (
    "member_id long, archive_url string, archive_path string, member_path string, parent_member string, depth int, "
    "is_dir boolean, size_bytes long, crc32 long, modified_at timestamp_ntz, landed_at timestamp_ntz"
)
PAYLOAD_SCHEMA = (
    "request_id long, table_code int, variable int, territorial_level string, url string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)


def _batches(spark, schema, batches, folder):
    """Write each batch of rows as its own Parquet file, named in arrival order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"stage{i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"stage{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, f"stage{i}", part), os.path.join(folder, "in", f"t-{i}.parquet"))


def test_older_landing_arriving_late_is_ignored(spark):
    # Made-up listing for the test: the newer landing arrives first, split in two batches.
    new, old = dt.datetime(2020, 6, 2), dt.datetime(2020, 5, 1)

    def row(mid, path, when):
        return (mid, "u", "a.zip", path, None, 1, False, 1, 0, when, when)

    scratch = tempfile.mkdtemp(prefix="edulake-order-")
    os.makedirs(os.path.join(scratch, "in"))
    _batches(spark, LANDING_SCHEMA, [[row(3, "x.CSV", new)], [row(4, "y.CSV", new)], [row(1, "x.CSV", old), row(2, "z.CSV", old)]], scratch)
    schema = spark.createDataFrame([], LANDING_SCHEMA).schema
    out = os.path.join(scratch, "registry")
    stream = ingest.stream_folder(spark, os.path.join(scratch, "in"), "t-*.parquet", schema, files_per_batch=1)
    ingest.run_to_end(ingest.landing_registry_stream(stream, out, os.path.join(scratch, "ckpt")))
    rows = sorted(r.member_id for r in ingest.landing_registry(spark, out).read().collect())
    assert rows == [3, 4]


def test_older_response_arriving_late_is_ignored(spark):
    # Made-up responses for the test: the newest accepted fetch arrives first.
    t = dt.datetime(2020, 3, 1)
    newer = (2, 6407, 606, "1", "u", t + dt.timedelta(days=2), 200, '[{"V":"new"}]')
    failed = (3, 6407, 606, "1", "u", t + dt.timedelta(days=3), 500, "erro")
    older = (1, 6407, 606, "1", "u", t, 200, '[{"V":"old"},{"V":"old2"}]')
    scratch = tempfile.mkdtemp(prefix="edulake-order-")
    os.makedirs(os.path.join(scratch, "in"))
    _batches(spark, PAYLOAD_SCHEMA, [[newer], [failed], [older]], scratch)
    schema = spark.createDataFrame([], PAYLOAD_SCHEMA).schema
    out = os.path.join(scratch, "records")
    stream = ingest.stream_folder(spark, os.path.join(scratch, "in"), "t-*.parquet", schema, files_per_batch=1)
    ingest.run_to_end(ingest.payload_records_stream(stream, out, os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt")))
    rows = [(r.request_id, r.record_no, r.V) for r in ingest.payload_records_table(spark, out).read().collect()]
    assert rows == [(2, 0, "new")]
    rejected = [r.request_id for r in ingest.rejected_payloads_table(spark, os.path.join(scratch, "quarantine")).read().collect()]
    assert rejected == [3]
