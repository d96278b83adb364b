"""Persistent log of the samples that a folder job has completed."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from methylmend.runtime.files import Folder


@dataclass(frozen=True)
class CompletionRecord:
    """A completed sample's run number, fingerprint of inputs and options, and output size."""

    run_no: int
    fingerprint: str
    n_bytes: int


class ProgressLog:
    """An append-only log stored as a folder of numbered JSON files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        names = [
            file.name for file in self._folder.files() if file.name.endswith(".json")
        ]
        self._notes = [json.loads(self._folder.read_note(name)) for name in names]
        self._next_note = 1 + max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def completions(self) -> dict[str, CompletionRecord]:
        """Return the latest completion record for each sample."""
        return {
            sample: CompletionRecord(**fields)
            for entry in self._notes
            for sample, fields in entry["completed"].items()
        }

    def begin_run(self) -> int:
        """Allocate and return the next run number, starting at 1."""
        run_no = 1 + max((entry["run_no"] for entry in self._notes), default=0)
        self.record(run_no, {})
        return run_no

    def record(self, run_no: int, completed: Mapping[str, CompletionRecord]) -> None:
        entry = {
            "run_no": run_no,
            "completed": {k: asdict(v) for k, v in completed.items()},
        }
        self._folder.write_note(
            f"{self._next_note:08d}.json", json.dumps(entry, indent=1)
        )
        self._notes.append(entry)
        self._next_note += 1
