"""Audit log of warehouse loads.

Every silver load appends one ``PROCEDURE_START`` row, one row per completed
step with the number of rows written and a fingerprint of them, and a ``PROCEDURE_END`` row; a failing
step appends a ``FAILED`` row with the error and its stack, and the error is
raised again.  The log is an append-only table that survives reruns.
"""

from __future__ import annotations

import time
import traceback
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import PROCEDURE_LOGS
from ledgerline.sources.storage import Warehouse

PROCEDURE = "load_data_into_silver_dataset"
LOG_TABLE = "procedure_logs"


class AuditLog:
    """Writer of one procedure's audit rows into ``<silver>.procedure_logs``."""

    def __init__(self, wh: Warehouse, procedure: str = PROCEDURE, layer: str = "silver"):
        self.wh = wh
        self.procedure = procedure
        self.layer = layer
        wh.ensure_table(layer, LOG_TABLE, PROCEDURE_LOGS, comment="What each load step did, one row for each event")
        self.started = None

    def _append(self, step: str, status: str, rows: int | None, message: str,
                error: str | None = None, stack: str | None = None, fingerprint: str | None = None) -> None:
        spark = self.wh.spark
        row = spark.createDataFrame(
            [(self.procedure, step, status, rows, message, error, stack, fingerprint)],
            "procedure_name string, step_name string, status string, rows_affected bigint, "
            "message string, error string, stack_trace string, fingerprint string")
        row = row.select(F.expr("uuid()").alias("log_id"), F.current_timestamp().alias("execution_ts"), "*")
        self.wh.append_rows(row, self.layer, LOG_TABLE, PROCEDURE_LOGS)

    def start(self, run_date: str) -> None:
        self.started = time.time()
        self._append("PROCEDURE_START", "RUNNING", None, f"silver load as of {run_date}")

    def end(self) -> None:
        seconds = int(time.time() - (self.started or time.time()))
        self._append("PROCEDURE_END", "COMPLETED", None,
                     f"all steps done after {seconds} s")

    def completed(self, step: str, rows: int, seconds: int, fingerprint: str | None = None) -> None:
        self._append(step, "COMPLETED", rows, f"{rows} rows written in {seconds} s", fingerprint=fingerprint)

    def failed(self, step: str | None, error: BaseException) -> None:
        name = step or "UNKNOWN_STEP"
        stack = "".join(traceback.format_exception(type(error), error, error.__traceback__))
        self._append(name, "FAILED", None, f"Error during step: {name}", str(error), stack)

    @contextmanager
    def step(self, name: str):
        """Time a step; log it COMPLETED with the rows it reports, or FAILED and re-raise."""
        t0 = time.time()
        box = {"rows": None, "fingerprint": None}
        try:
            yield box
        except BaseException as exc:
            self.failed(name, exc)
            raise
        self.completed(name, int(box["rows"] or 0), int(time.time() - t0), box["fingerprint"])


def content_history(log: DataFrame) -> DataFrame:
    """Per silver load and table: rows, fingerprint, and whether the content is that of the load before.

    Loads are numbered from 1.  A table that a broken-off load didn't reach has
    no row for it.
    """
    loads = log.where(F.col("procedure_name") == PROCEDURE)
    started = F.count(F.when(F.col("step_name") == "PROCEDURE_START", 1))
    numbered = loads.withColumn("run_no", started.over(Window.partitionBy("procedure_name").orderBy("execution_ts")).cast("int"))
    steps = numbered.where(F.col("step_name").startswith("load_silver_") & (F.col("status") == "COMPLETED"))
    before = F.lag("fingerprint").over(Window.partitionBy("step_name").orderBy("run_no"))
    return steps.select("run_no", F.substring("step_name", len("load_silver_") + 1, 100).alias("table_name"),
                        F.col("rows_affected").alias("row_count"), "fingerprint", (F.col("fingerprint") == before).alias("same_as_before"))
