"""Run one job over a folder of tables and write its result as Parquet.

    python -m sensorium JOB DATA_DIR OUTPUT_DIR

The session comes from `SparkSession.builder.getOrCreate()`, so spark-submit
settings (master, checkpoint folder, shuffle partitions) apply.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sensorium.jobs.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        print("jobs: " + ", ".join(sorted(JOBS)), file=sys.stderr)
        return 2
    job, data_dir, out = argv
    spark = SparkSession.builder.appName(f"sensorium-{job}").getOrCreate()
    JOBS[job](spark, data_dir).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
