"""The first of two runs of the streaming jobs, in a process of its own: ``python -m tests.first_process <folder>``.

Spark's default catalog forgets its tables when a process ends; the second run finds only the files."""

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changelake.maintenance import tables as maint
from changelake.sinks import tables
from changelake.streaming import ingest


def run_streams(spark, work: str) -> None:
    for job, name in ((ingest.ingest_stream, "t_two_log"), (ingest.stream_latest_state, "t_two_state"), (ingest.stream_daily_stats, "t_two_stats")):
        job(spark, f"{work}/in", name, f"{work}/{name}/checkpoint", f"{work}/{name}/table")


if __name__ == "__main__":
    folder = sys.argv[1]
    session = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", f"{folder}/shared").getOrCreate())
    run_streams(session, folder)
    log = session.table("t_two_log")
    tables.append_table(log.withColumn("offset", F.col("offset") + 1000), "t_two_log")  # a second file in every partition
    maint.compact(session, "t_two_log", ingest.CHANGE_LOG_PARTITION)
    tables.delete_where(session, "t_two_log", F.col("offset") >= 1000, ingest.CHANGE_LOG_PARTITION)
    tables.delete_where(session, "t_two_log", F.col("order_id") == 3, ingest.CHANGE_LOG_PARTITION)
