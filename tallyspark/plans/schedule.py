"""Scheduled jobs: which runs are due, one run for all that were missed, and a ledger of what is done."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.exprs import utc_instant
from tallyspark.plans import jobs
from tallyspark.schema import DEFAULT_AS_OF
from tallyspark.sources import Tables

LEDGER = "job string, due_at timestamp, status string, rows bigint"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScheduledJob:
    """A job due every ``every`` at ``offset`` past midnight UTC; ``run`` returns how many rows it yielded."""
    name: str
    every: timedelta
    offset: timedelta
    run: Callable[[datetime], int]

    def due_times(self, after: datetime, until: datetime) -> list[datetime]:
        """Due times later than ``after`` and not later than ``until``."""
        origin = datetime(1970, 1, 1, tzinfo=timezone.utc) + self.offset
        number = (after - origin) // self.every + 1
        times = []
        while (due := origin + number * self.every) <= until:
            times.append(due)
            number += 1
        return times


def catch_up(spark: SparkSession, schedule: list[ScheduledJob], ledger_path: str, last_done: datetime,
             as_of: datetime) -> DataFrame:
    """Run each job once if any of its due times isn't in the ledger yet, and add them all to it.

    A job's due times are written after it has run. If it fails, they stay due for the next call, and the other
    jobs run nevertheless. Returns the ledger between ``last_done`` and ``as_of``.
    """
    last_done, as_of = utc_instant(last_done), utc_instant(as_of)
    ledger = jobs.read_if_exists(spark, ledger_path)
    done = set() if ledger is None else {
        (r["job"], r["due_at"].astimezone(timezone.utc)) for r in ledger.where(F.col("due_at") > F.lit(last_done)).collect()}
    for job in schedule:
        due = [t for t in job.due_times(last_done, as_of) if (job.name, t) not in done]
        if not due:
            continue
        try:
            rows = job.run(as_of)
        except Exception:  # one job's failure must not hold up the others
            _log.exception("%s failed; its %d runs stay due", job.name, len(due))
            continue
        entries = [(job.name, t, "combined", None) for t in due[:-1]] + [(job.name, due[-1], "run", rows)]
        spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(ledger_path)
    ledger = jobs.read_if_exists(spark, ledger_path)
    if ledger is None:
        return spark.createDataFrame([], LEDGER)
    return ledger.where((F.col("due_at") > F.lit(last_done)) & (F.col("due_at") <= F.lit(as_of)))


def catch_up_scheduled_jobs(spark: SparkSession, table_dir: str, events_path: str, out_dir: str,
                            last_done: datetime = datetime(2025, 5, 29, tzinfo=timezone.utc),
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Metering records daily at 02:00, retention daily at 03:00 and welcome mails every hour, as far as due.

    ``events_path`` is the stored events table, partitioned by event_date.
    """
    t = Tables(spark, table_dir)
    purges = os.path.join(out_dir, "retention_reports")

    def purge(now: datetime) -> int:
        reports = jobs.run_retention_cleanup(spark, events_path, t.api_keys, t.accounts, purges, now)
        return reports.agg(F.max_by("total_deleted", "run_at")).first()[0]

    day, hour = timedelta(days=1), timedelta(hours=1)
    return catch_up(spark, [
        ScheduledJob("package_sync_metering", day, 2 * hour, lambda now: jobs.run_package_sync(
            spark, table_dir, os.path.join(out_dir, "metering", f"{now:%Y%m%dT%H%M%S}")).count()),
        ScheduledJob("retention_cleanup", day, 3 * hour, purge),
        ScheduledJob("welcome_eligible_users", hour, timedelta(0), lambda now: jobs.run_welcome_selection(
            spark, table_dir, os.path.join(out_dir, "welcome", f"{now:%Y%m%dT%H%M%S}"), now).count()),
    ], os.path.join(out_dir, "ledger"), last_done, as_of)
