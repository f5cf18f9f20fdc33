"""A fake key-value store that records the batches written by executors."""

import pickle
import sys
import time
import uuid
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingStore:
    """Record batches on disk. With ``fail_once``, the first task to send a batch then fails, simulating executor loss."""

    def __init__(self, directory: Path, fail_once: bool = False):
        directory.mkdir()
        self._folder = directory
        self._fail_once = fail_once

    def connect(self):
        return self

    def send(self, store, puts) -> None:
        (self._folder / f"{time.time_ns()}-{uuid.uuid4().hex}.batch").write_bytes(
            pickle.dumps((store, list(puts)))
        )
        if self._fail_once and not (self._folder / "failed").exists():
            (self._folder / "failed").touch()
            raise ConnectionError("made-up outage")

    def delete(self, store, keys) -> None:
        self.send(store, [(key, {}) for key in keys])

    def close(self) -> None:
        pass

    def batches(self) -> list[tuple[str, list]]:
        return [
            pickle.loads(path.read_bytes())
            for path in sorted(self._folder.glob("*.batch"))
        ]

    def contents(self) -> dict[tuple[str, str], dict[str, str]]:
        """Return the decoded cells for each (store, key) after applying all puts and deletes."""
        latest_cells = {
            (store, key.decode()): {
                name.decode(): value.decode() for name, value in cells.items()
            }
            for store, puts in self.batches()
            for key, cells in puts
        }
        return {key: cells for key, cells in latest_cells.items() if cells}
