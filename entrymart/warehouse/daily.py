"""The scheduler-agnostic daily pipeline: build and validate, publish, then load the eight tables."""

import logging
import time
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from entrymart.session import run_concurrently
from entrymart.settings import Settings
from entrymart.storage.files import Location
from entrymart.warehouse.build import build_star_schema
from entrymart.warehouse.lease import RunLease
from entrymart.warehouse.refresh import TARGET_TABLES, load_table, publish
from entrymart.warehouse.store import StarStore
from entrymart.warehouse.targets import open_warehouse

Step = Callable[[], object]

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession, settings: Settings, day: date, max_steps: int | None = None
) -> list[str]:
    """Run the pending steps for ``day`` and return their names.

    Each completed step writes a marker under ``settings.runs``, so a run that failed, was killed or
    stopped after ``max_steps`` resumes where it left off. Every step overwrites its output and is
    idempotent. Raises `RunInProgress` if another run is active.
    """
    runs_dir = Location(spark, settings.runs)
    marker_dir = runs_dir / day.isoformat()
    executed: list[str] = []

    def run_step(name: str, step: Step) -> None:
        _run_with_retries(name, step, settings, lease)
        (marker_dir / name).touch()
        log.info("Finished step %s of %s", name, day)

    with RunLease(runs_dir / "lease") as lease:
        already_completed = marker_dir.names()
        for stage in _build_stages(spark, settings):
            pending = [name for name in stage if name not in already_completed]
            steps_to_run = (
                pending if max_steps is None else pending[: max_steps - len(executed)]
            )
            run_concurrently(
                spark, [partial(run_step, name, stage[name]) for name in steps_to_run]
            )
            executed += steps_to_run
    return executed


def _build_stages(spark: SparkSession, settings: Settings) -> list[dict[str, Step]]:
    """Return each stage's steps by name. Stages run sequentially; steps within a stage run concurrently."""
    published = StarStore(spark, settings.published)
    warehouse = open_warehouse(spark, settings.warehouse)
    return [
        {"build": partial(build_star_schema, spark, settings.inputs, settings.star)},
        {
            "publish": partial(
                publish, StarStore(spark, settings.star), settings.published
            )
        },
        {
            f"load_{target}": partial(load_table, published, warehouse, target)
            for target in TARGET_TABLES
        },
    ]


def _run_with_retries(
    name: str, step: Step, settings: Settings, lease: RunLease
) -> None:
    for retries_left in range(settings.retries, -1, -1):
        lease.confirm()
        try:
            step()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "Step %s failed; trying again in %g s",
                name,
                settings.retry_delay_seconds,
                exc_info=True,
            )
            time.sleep(settings.retry_delay_seconds)
