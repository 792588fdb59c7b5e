"""Run gold jobs from the command line.

    python -m edulake <data_dir> [job ...]

Without job names all nine gold jobs run (see ``plans.refresh``); with names, only
those. Settings such as ``spark.edulake.root`` come from the usual Spark configuration
(``spark-submit --conf`` or ``spark-defaults.conf``). Prints one line per gold table
with its row count.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if not argv:
        print(__doc__)
        return 2
    from edulake.lake import default_lake
    from edulake.plans.refresh import GOLD_JOBS, job_inputs, refresh_all_gold
    from edulake.plans.job import run_job

    data_dir, names = argv[0], set(argv[1:])
    spark = SparkSession.builder.appName("edulake").getOrCreate()
    known = {spec.name: spec for spec in GOLD_JOBS}
    unknown = names - set(known)
    if unknown:
        print(f"unknown jobs: {sorted(unknown)}; known: {sorted(known)}")
        return 2
    if not names:
        rows = [(r.table_name, r.row_count, r.ok) for r in refresh_all_gold(spark, data_dir).collect()]
    else:
        rows = []
        for name in sorted(names):
            gold, _ = run_job(spark, known[name], job_inputs(spark, data_dir, known[name]), default_lake(spark))
            rows.append((known[name].gold_table, gold.count(), True))
    for table, count, ok in rows:
        print(f"{table}\t{count}\t{'ok' if ok else 'FAILED'}")
    return 0 if all(ok for _, _, ok in rows) else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
