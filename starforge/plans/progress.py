"""Progress tracking for a warehouse build, persisted in the build folder."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starforge.schemas import STAR_SCHEMAS
from starforge.storage import list_names, qualify_path, write_marker

logger = logging.getLogger(__name__)

# The load stage consists of the export followed by one step per table.
STEPS = ("extract", "clean", "transform", "export", *STAR_SCHEMAS, "done")


class StageNotReady(RuntimeError):
    """Raised when the output of an unfinished step is required."""


@dataclass(frozen=True)
class ProgressTracker:
    """Track build progress with marker files. The latest marker names the first unfinished step.

    Starting a step resets progress to that step, which invalidates partial output and anything
    built from stale input. Each marker also identifies the ``warehouse`` folder, so tables loaded
    into a different warehouse do not count as loaded into this one.
    """

    spark: SparkSession
    folder: str
    warehouse: str

    def started(self) -> bool:
        """Return whether a build has been started in the folder."""
        return bool(self._markers())

    def next_step(self) -> str:
        """Return the first unfinished step in ``STEPS``."""
        markers = self._markers()
        if not markers:
            return STEPS[0]
        step = markers[-1].split("-")[1]
        if markers[-1].endswith(self._warehouse_digest()):
            return step
        return min(step, *STAR_SCHEMAS, key=STEPS.index)

    def finished(self, step: str) -> bool:
        """Return whether the step's output is complete and built from the current input."""
        return STEPS.index(step) < STEPS.index(self.next_step())

    def require(self, step: str) -> None:
        """Raise ``StageNotReady`` unless the step has finished."""
        if not self.finished(step):
            raise StageNotReady(
                f"The step {self.next_step()} has not finished in {self.folder}."
            )

    @contextmanager
    def running(self, step: str, starts_build: bool = False) -> Iterator[None]:
        """Mark a step as unfinished until the ``with`` block completes successfully."""
        step_index = STEPS.index(step)
        if not starts_build:
            self.require(STEPS[step_index - 1])
        # The first step's input is not persisted, so the build cannot resume until it completes.
        self._mark(STEPS[0] if starts_build else step)
        logger.info("Starting %s in %s", step, self.folder)
        yield
        self._mark(STEPS[step_index + 1])

    def _mark(self, step: str) -> None:
        marker_name = f"{len(self._markers()):09d}-{step}-{self._warehouse_digest()}"
        write_marker(self.spark, f"{self.folder}/_progress/{marker_name}")

    def _warehouse_digest(self) -> str:
        return uuid.uuid5(
            uuid.NAMESPACE_URL, qualify_path(self.spark, self.warehouse)
        ).hex

    def _markers(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/_progress")
