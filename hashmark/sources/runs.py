"""Run tracking that distinguishes resuming an interrupted job from starting a new run."""

from __future__ import annotations

from urllib.parse import quote

from hashmark.sources.files import Location

_FINISHED_MARKER = "_FINISHED"


class Run:
    """A job's current run. Resumes the latest run in ``runs_dir`` if it is unfinished, otherwise starts a new one."""

    def __init__(self, runs_dir: Location) -> None:
        latest_run_id = max(map(int, runs_dir.names()), default=0)
        self._folder = runs_dir / str(
            latest_run_id + (runs_dir / str(latest_run_id) / _FINISHED_MARKER).exists()
        )

    def receipt(self, step: str) -> Location:
        """Return the path of the marker file that records the completion of ``step`` in this run."""
        return self._folder / f"step_{quote(step, safe='')}"

    def finish(self) -> None:
        """Mark the run as finished, so the next run executes every step again."""
        (self._folder / _FINISHED_MARKER).write_note()
