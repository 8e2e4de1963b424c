"""List inactive landing directories less often, so a run need not list every file ever landed.

A directory is listed on each of the `interval` runs after its last change. It then becomes inactive
and is listed once every `interval` runs, staggered by a hash of its name to spread the work evenly.
A file that lands in it is therefore delayed by fewer than `interval` runs, and is never missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from pathlib import PurePosixPath

from gustline.sources.folders import SharedPath


class SweepSchedule:
    """One run's listing schedule. Runs are counted in `counter_dir`, so idle days skip nothing."""

    def __init__(self, counter_dir: SharedPath, interval: int = 1):
        if interval < 1:
            raise ValueError("a sweep takes at least one run")
        self._counter = counter_dir
        self._length = interval
        self.run = max(counter_dir.numbered("run"), default=-1) + 1

    def resting(self, progress: Mapping[str, Mapping]) -> set[str]:
        """Return the directories to skip, given each one's `digest` and last changed `run`.

        Partially recorded directories and ancestors of other tracked directories are never skipped.
        """
        ancestors = {
            "",
            *(
                str(parent)
                for name in progress
                for parent in PurePosixPath(name).parents
            ),
        }
        return {
            name
            for name, state in progress.items()
            if name not in ancestors
            and state["digest"] is not None
            and self.run - state.get("run", 0) > self._length
            and (self.run + zlib.crc32(name.encode())) % self._length
        }

    def finish(self) -> None:
        """Advance the run counter. If a run stops before this, the next repeats its schedule."""
        if self._length > 1:
            (self._counter / f"run={self.run}").pin("")
