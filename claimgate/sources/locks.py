"""A lease-based write lock on a directory that works across applications."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from claimgate.storage import Location

LEASE_SECONDS = 60
"""A lock file that has not been renewed for this long expires, and its writer is presumed dead."""

_held_locks: ContextVar[frozenset[str]] = ContextVar("held_locks", default=frozenset())


class _LockFile(Location):
    """An empty, uniquely named file that signals a writer is requesting or holding the lock."""

    def __init__(self, folder: Location):
        super().__init__(folder.spark, folder / uuid.uuid4().hex)

    def is_the_only_one(self) -> bool:
        """Write this lock file, then return whether it is the only unexpired one.

        Writing before listing guarantees that at least one of two concurrent writers sees the other.
        """
        self.write_text("")
        modification_times = self.parent.modification_times()
        expiry_cutoff_ms = modification_times.pop(self.name) - 1000 * LEASE_SECONDS
        return all(
            modified_at < expiry_cutoff_ms
            for modified_at in modification_times.values()
        )

    def renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            self.write_text("")

    def withdraw(self) -> None:
        self._file_system.delete(self._hadoop_path, False)


@contextmanager
def exclusively(
    folder: Location, on_entry: Callable[[], object] = lambda: None
) -> Iterator[None]:
    """Block until the write lock on `folder` is acquired, and hold it for the duration of the `with` block.

    The lock is reentrant. Only the outermost block calls `on_entry`, which is used to recover from a crashed writer.
    """
    if folder.path in _held_locks.get():
        yield
        return
    lock_file = _LockFile(folder / "_writers")
    stop_event = threading.Event()
    while not lock_file.is_the_only_one():
        lock_file.withdraw()
        time.sleep(random.uniform(0.05, 0.5))
    renewal_thread = threading.Thread(
        target=lock_file.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    context_token = _held_locks.set(_held_locks.get() | {folder.path})
    try:
        on_entry()
        yield
    finally:
        _held_locks.reset(context_token)
        stop_event.set()
        renewal_thread.join()
        lock_file.withdraw()
