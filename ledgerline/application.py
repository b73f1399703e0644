"""One layer of a warehouse as a Spark application of its own.

``python -m ledgerline.application ROOT bronze --source DIR`` loads the raw
tables, ``silver`` and ``gold`` build on what the layer before has stored under
``ROOT``, and ``tables --output DIR`` counts the rows of all tables and views.
The applications share nothing but the warehouse folder, so a scheduler can run
them as separate steps.
"""

from __future__ import annotations

import argparse
import os
import subprocess
import sys
from contextlib import suppress

from pyspark.sql import SparkSession

from ledgerline.plans.load import load_bronze, load_silver, publish_gold_views
from ledgerline.schemas import BRONZE, GOLD, SILVER
from ledgerline.sources.feeds import read_feed_tables
from ledgerline.sources.storage import Warehouse

DIMENSION_ROWS = {f"{name}_rows": GOLD[name] for name in ("dim_customers", "dim_products")}
# Settings that a new application takes over from the one that starts it.
SHARED_SETTINGS = ("spark.master", "spark.sql.", "spark.hadoop.", "spark.checkpoint.", "spark.executor", "spark.driver.memory", "spark.jars", "spark.local.dir", "spark.ui.")


def count_tables(wh: Warehouse, output: str) -> None:
    """Read every table and view by its qualified name, and store their row counts."""
    wh.attach("bronze", BRONZE)
    wh.attach("silver", SILVER)
    wh.attach("gold", DIMENSION_ROWS)
    names = [(layer, table) for layer, tables in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)) for table in tables]
    rows = [(layer, table, wh.spark.table(wh.name(layer, table)).count()) for layer, table in names]
    wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint").coalesce(1).write.parquet(output)


def run_task(wh: Warehouse, task: str, source: str | None = None, output: str | None = None) -> None:
    if task == "tables":
        count_tables(wh, output)
    elif task == "gold":
        wh.attach("silver", SILVER)
        wh.attach("gold", DIMENSION_ROWS)
        publish_gold_views(wh)
    elif task == "silver":
        wh.attach("bronze", BRONZE)
        load_silver(wh)
    else:
        load_bronze(wh, read_feed_tables(wh.spark, source))


def _launch(wh: Warehouse, task: str, paths: dict[str, str]) -> subprocess.Popen:
    """A new application with this session's settings; it starts its session and waits for a line of input."""
    command = [sys.executable, "-m", "ledgerline.application", wh.root, task, "--wait", "--prefix", wh.prefix, "--run-date", wh.run_date]
    for name, path in paths.items():
        command += [f"--{name}", path]
    settings = dict(wh.spark.sparkContext.getConf().getAll()) | {"spark.sql.warehouse.dir": wh.spark.conf.get("spark.sql.warehouse.dir")}
    for name, value in settings.items():
        if name.startswith(SHARED_SETTINGS):
            command += ["--conf", f"{name}={value}"]
    environment = {name: value for name, value in os.environ.items() if not name.startswith("PYSPARK_GATEWAY")}
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, sys.path))
    return subprocess.Popen(command, env=environment, stdin=subprocess.PIPE, stdout=subprocess.DEVNULL, stderr=subprocess.PIPE, text=True)


def run_in_turn(wh: Warehouse, tasks: dict[str, dict[str, str]]) -> None:
    """Run tasks (with their paths) one after another, each in a new application of its own.

    While one is at work, the next application starts its session.  If a task
    fails, the one that waits ends without doing anything.
    """
    order = list(tasks)
    ready = _launch(wh, order[0], tasks[order[0]])
    for task, following in zip(order, [*order[1:], None]):
        now = ready
        with suppress(BrokenPipeError):
            now.stdin.write("\n")
            now.stdin.flush()
        ready = _launch(wh, following, tasks[following]) if following else None
        errors = now.communicate()[1]
        if now.returncode:
            if ready:
                ready.communicate()
            raise RuntimeError(f"the application for {task} failed:\n{errors[-4000:]}")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("root", help="folder of the warehouse")
    parser.add_argument("task", choices=("bronze", "silver", "gold", "tables"))
    parser.add_argument("--source", help="folder with <feed>.parquet tables, for bronze")
    parser.add_argument("--output", help="new folder for the row counts, for tables")
    parser.add_argument("--prefix", default="dwh_", help="prefix of the namespaces")
    parser.add_argument("--run-date", default=Warehouse.run_date)
    parser.add_argument("--wait", action="store_true", help="begin the task only after a line of input, and end without one")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting NAME=VALUE")
    given = parser.parse_args()
    builder = SparkSession.builder.appName(f"ledgerline-{given.task}")
    for setting in given.conf:
        builder = builder.config(*setting.split("=", 1))
    spark = builder.getOrCreate()
    if given.wait:
        # A first small job, so that executors and Spark's planner are ready too.
        spark.range(1).groupBy("id").count().collect()
    if not given.wait or sys.stdin.readline():
        run_task(Warehouse(spark, given.root, prefix=given.prefix, run_date=given.run_date), given.task, given.source, given.output)
    spark.stop()


if __name__ == "__main__":
    main()
