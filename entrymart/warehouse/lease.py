"""A lease that allows one active run at a time, backed by marker files on shared storage.

A run acquires the lease by exclusively creating the marker for the next generation number. A heartbeat
renews the marker while the run is alive, so a killed run's lease expires without any cleanup.
"""

import logging
import threading
import time
from typing import Self

from py4j.protocol import Py4JError

from entrymart.storage.files import Location

log = logging.getLogger(__name__)


class RunInProgress(Exception):
    """Another run is active."""


class RunLease:
    """A non-blocking lease context manager that raises `RunInProgress` if the lease is already held."""

    def __init__(self, folder: Location, ttl_seconds: float = 600.0):
        self._folder = folder
        self._expires_after = ttl_seconds
        self._turn = 0
        self._ended = threading.Event()
        self._renewal = threading.Thread(target=self._renew, daemon=True)

    def __enter__(self) -> Self:
        last_generation = self._last_turn()
        if (last_generation and self._is_active(last_generation)) or not self._marker(
            last_generation + 1
        ).claim():
            raise RunInProgress(f"Another run holds the lease in {self._folder.uri}")
        self._turn = last_generation + 1
        self._renewal.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._ended.set()
        self._renewal.join()
        self._marker(self._turn).beside(".ended").touch()

    def confirm(self) -> None:
        """Raise `RunInProgress` if the lease expired and another run acquired it."""
        if self._last_turn() != self._turn:
            raise RunInProgress(
                f"The lease in {self._folder.uri} expired and went to another run"
            )

    def _marker(self, generation: int) -> Location:
        return self._folder / f"{generation:08d}"

    def _last_turn(self) -> int:
        return max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=0
        )

    def _is_active(self, generation: int) -> bool:
        marker = self._marker(generation)
        return (
            not marker.beside(".ended").exists()
            and time.time() - marker.modified_at() < self._expires_after
        )

    def _renew(self) -> None:
        while not self._ended.wait(self._expires_after / 5):
            try:
                self._marker(self._turn).touch()
            except Py4JError:
                log.warning(
                    "Could not renew the lease in %s; will try again",
                    self._folder.uri,
                    exc_info=True,
                )
