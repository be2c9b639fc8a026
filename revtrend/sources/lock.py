"""A lock with an owner, so that two runs never publish to the same place at once.

Each run that takes the lock writes a claim file of its own, ``<path>.<number>``, holding a token.
The claim with the highest number counts. Its owner renews it; a claim that was not renewed
in time belongs to a dead run, and the next run takes the number after it. As a number can only
be claimed once, two runs that find the same dead claim cannot both take over. Claims of dead
runs stay as they are, a few bytes each.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from revtrend.sources import fs


class OverlappingRun(RuntimeError):
    """Another run holds the lock."""


class LostLock(RuntimeError):
    """This run held the lock, but could not renew it in time or was overtaken."""


class Claim:
    """One run's hold on the lock."""

    def __init__(self, spark: SparkSession, path: str, number: int, expires_seconds: float):
        self.spark, self.path, self.number, self.expires_seconds = spark, path, number, expires_seconds
        self.file, self.token = f"{path}.{number:09d}", uuid.uuid4().hex
        self.renewed, self.writing = time.monotonic(), threading.Lock()

    def renew(self) -> None:
        """Write the claim anew. One that has expired stays so, as another run may have taken over."""
        with self.writing:
            at = time.monotonic()
            if not self.expired():
                fs.write_text(self.spark, self.file, self.token)
                self.renewed = at

    def expired(self) -> bool:
        return time.monotonic() - self.renewed >= self.expires_seconds

    def held(self) -> bool:
        """Whether this run still owns the lock: its claim is fresh, its own and the latest."""
        with self.writing:
            own = fs.read_text(self.spark, self.file) == self.token
        return own and latest_claim(self.spark, self.path) == self.number and not self.expired()

    def require(self) -> None:
        """Raise ``LostLock`` unless this run still owns the lock; call it right before publishing."""
        if not self.held():
            raise LostLock(f"this run no longer holds {self.path}")


def latest_claim(spark: SparkSession, path: str) -> int:
    """The highest number claimed; 0 without claims."""
    return max((int(p.rsplit(".", 1)[1]) for p in fs.glob_paths(spark, f"{path}.*")), default=0)


def take_lock(spark: SparkSession, path: str, expires_seconds: float, settle_seconds: float = 0.3) -> Claim:
    """Claim the lock at ``path``, or raise ``OverlappingRun`` if a live run holds it.

    After ``settle_seconds`` the claim is read back: on a filesystem that lets two runs create the
    same file at the same moment, only the one whose token stayed goes on.
    """
    latest = latest_claim(spark, path)
    age = fs.age_seconds(spark, f"{path}.{latest:09d}") if latest else None
    if age is not None and age < expires_seconds:
        raise OverlappingRun(f"another run renewed its claim on {path} {age:.0f} seconds ago")
    claim = Claim(spark, path, latest + 1, expires_seconds)
    if not fs.create_text(spark, claim.file, claim.token):
        raise OverlappingRun(f"another run has just claimed {path}")
    time.sleep(settle_seconds)
    if not claim.held():
        raise OverlappingRun(f"another run claimed {path} at the same time")
    return claim


@contextmanager
def held_lock(spark: SparkSession, path: str, renew_seconds: float = 60, expires_seconds: float = 600) -> Iterator[Claim]:
    """Hold the lock at ``path`` and keep renewing it; raise ``OverlappingRun`` if another run holds it.

    A renewal that fails is tried again until the claim expires. At the end the claim is removed
    if it is still this run's own.
    """
    claim = take_lock(spark, path, expires_seconds)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(renew_seconds) and not claim.expired():
            try:
                claim.renew()
            except (Py4JError, OSError):
                continue  # the next turn tries again; require() tells if that came too late

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield claim
    finally:
        done.set()
        keeper.join()
        if fs.read_text(spark, claim.file) == claim.token:
            fs.delete(spark, claim.file)
