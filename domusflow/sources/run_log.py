"""The warehouse's own log of refresh runs, one line per event."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.sources.schemas import REFRESH_LOG
from domusflow.sources.warehouse import Warehouse

RUN_LOG = "checks/refresh_log"
LOAD, BUILD, CHECK = "load", "build", "check"  # the steps, in order


def read_run_log(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.read_appended(RUN_LOG, REFRESH_LOG)


class RunLog:
    """Logs one attempt of a run as it goes: a killed run just stops logging.
    Pass the ``run_id`` of an earlier run to log a retry of it."""

    def __init__(self, warehouse: Warehouse, as_of: dt.date, run_id: int | None = None):
        self.warehouse, self.as_of, self.attempt = warehouse, as_of, 1
        self.run_id = time.time_ns() // 1000 if run_id is None else run_id
        earlier = read_run_log(warehouse) if run_id is not None else None
        if earlier is not None:
            last = earlier.where(F.col("run_id") == run_id).agg(F.max("attempt")).first()[0]
            self.attempt = (last or 0) + 1

    def write(self, *events: tuple) -> None:
        """Append (step, event, check, column_name, failures) lines."""
        now = dt.datetime.now()
        rows = [(self.run_id, self.attempt, now, self.as_of, *event) for event in events]
        frame = self.warehouse.spark.createDataFrame(rows, REFRESH_LOG)
        self.warehouse.append(frame.coalesce(1), RUN_LOG)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start of a step and how it ended."""
        self.write((name, "started", None, None, None))
        try:
            yield
        except Exception:
            self.write((name, "failed", None, None, None))
            raise
        self.write((name, "finished", None, None, None))

    def results(self, report: DataFrame) -> bool:
        """Log the result of every assertion; true if all hold."""
        rows = report.select("check", "column_name", "failures").collect()  # 23 rows
        self.write(*[(CHECK, "result", *row) for row in rows])
        return not any(row["failures"] for row in rows)
