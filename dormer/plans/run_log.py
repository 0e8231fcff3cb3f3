"""Persistent event log for a pipeline run, also used to resume an interrupted run."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from dormer.sources.files import JsonFolder

_log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a step fails after exhausting its retries."""


class RunLog:
    """Append-only log with one immutable JSON file per event under `<folder>/<run time>/`."""

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime) -> None:
        self._files = JsonFolder(
            spark, f"{folder}/{run_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"
        )
        self.events: list[dict[str, Any]] = [
            self._files.read(n) for n in self._files.names()
        ]

    def record(self, event: str, **details: Any) -> dict[str, Any]:
        """Append an event to the log and return it."""
        entry = {"event": event, "at": datetime.now(UTC).isoformat(), **details}
        self._files.create(f"{len(self.events):05d}-{event}.json", entry)
        self.events.append(entry)
        level = logging.WARNING if details.get("outcome") == "failed" else logging.INFO
        _log.log(level, "%s: %s", event, details)
        return entry

    def attempts(self, step: str) -> list[dict[str, Any]]:
        """Return the step's recorded attempts, including those from earlier processes."""
        return [e for e in self.events if e["event"] == "attempt" and e["step"] == step]

    def complete[Result](
        self,
        step: str,
        action: Callable[[], Result],
        retries: int,
        retry_delay: timedelta,
    ) -> Result:
        """Run the step with retries and return its result, reusing any earlier successful result.

        Actions must be idempotent, since the process can crash before their success is recorded.
        """
        for attempt in self.attempts(step):
            if attempt["outcome"] == "succeeded":
                return attempt["result"]

        while True:
            attempt_info = {"step": step, "number": len(self.attempts(step)) + 1}
            try:
                result = action()
            except Exception as error:
                self.record(
                    "attempt",
                    **attempt_info,
                    outcome="failed",
                    error=_format_error(error),
                )
                if retries <= 0:
                    raise StepFailed(
                        f"{step} failed on attempt {attempt_info['number']}"
                    ) from error
                retries -= 1
                time.sleep(retry_delay.total_seconds())
            else:
                self.record(
                    "attempt", **attempt_info, outcome="succeeded", result=result
                )
                return result


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
