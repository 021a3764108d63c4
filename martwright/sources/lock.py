"""Lease-based locking that prevents concurrent runs using lock files in a shared folder."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from martwright.sources.files import HadoopFileSystem


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = 300
) -> Iterator[None]:
    """Hold the lock in `folder` for the duration of the block, or raise `AlreadyRunningError`.

    Each run writes its own lock file before checking for others, so if two start concurrently, at least one
    aborts. A heartbeat thread renews the lease; a crashed run's lock expires after `lease_seconds`.
    """
    fs = HadoopFileSystem(spark, folder)
    lock_name = f"run-{uuid4().hex}"
    lock_path = f"{folder}/{lock_name}"
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 5):
            fs.write_text(lock_path)

    fs.write_text(lock_path)
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        lock_mtimes = fs.modified(folder)
        now = lock_mtimes.pop(lock_name)
        if conflicting_locks := [
            name for name, mtime in lock_mtimes.items() if now - mtime < lease_seconds
        ]:
            raise AlreadyRunningError(
                f"{folder} is held by {', '.join(conflicting_locks)}"
            )
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        fs.remove_file(lock_path)
