"""Replace directories with staged output, in idempotent steps that can resume after a crash."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

from fieldhouse.sources.folders import RETIRED, Folder


class Swap(NamedTuple):
    """A replacement of `place` with `staged` under `root`, or its removal if `staged` is None."""

    root: str
    place: str
    staged: str | None

    def carry_out(self, spark: SparkSession) -> None:
        """Run or resume the swap, archiving the previous contents under `RETIRED`.

        A marker is created once the old files have been moved. It distinguishes old files from new
        ones even if a non-atomic, file-by-file directory rename was interrupted.
        """
        folder = Folder(spark, self.root)
        marker_path = f"{self.staged}.vacated"
        if self.staged is None:
            self._retire(folder)
        elif folder.exists(marker_path):
            _move_remaining_files(folder, self.staged, self.place)
        elif folder.exists(self.staged):
            self._retire(folder)
            folder.create_folder(marker_path)
            folder.move(self.staged, self.place)
            folder.discard(marker_path)

    def _retire(self, folder: Folder) -> None:
        if folder.exists(self.place):
            folder.move(
                self.place, f"{RETIRED}/version={uuid.uuid4().hex[:12]}/{self.place}"
            )


def plan_swaps(
    folder: Folder,
    target_dir: str,
    staging_dir: str,
    preserved_dirs: Collection[str] = (),
) -> list[Swap]:
    """Plan the swaps that replace `target_dir` with `staging_dir`, keeping its `preserved_dirs`."""
    if not preserved_dirs:
        return [Swap(folder.uri, target_dir, staging_dir)]
    sources = dict.fromkeys(folder.names(target_dir)) | {
        n: f"{staging_dir}/{n}" for n in folder.names(staging_dir)
    }
    return [
        Swap(folder.uri, f"{target_dir}/{name}", source)
        for name, source in sources.items()
        if name not in preserved_dirs and not name.startswith(("_", "."))
    ]


def _move_remaining_files(folder: Folder, source: str, target: str) -> None:
    if folder.exists(target):
        for name in folder.names(source):
            _move_remaining_files(folder, f"{source}/{name}", f"{target}/{name}")
    elif folder.exists(source):
        folder.move(source, target)
