"""A file-based lease that prevents concurrent loads into the same target."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from swathmart.sources.files import Files

LEASE_SECONDS = 300.0

log = logging.getLogger(__name__)


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease in `folder` for the duration of the block, or raise `AlreadyRunning`.

    Each run writes its own lease file, `<holder>-<expiry>`, before checking for others, so if two
    runs start simultaneously, at most one proceeds. A background thread renews the lease while the
    run is active. A crashed run's lease expires on its own and needs no cleanup.
    """
    files = Files(spark, folder)
    run_id = uuid4().hex
    lease_paths: list[str] = []
    stop_event = threading.Event()

    def write_lease_file() -> None:
        path = f"{folder}/{run_id}-{time.time() + lease_seconds:.3f}"
        files.create_text(path, "")
        lease_paths.append(path)

    def renew_until_stopped() -> None:
        while not stop_event.wait(lease_seconds / 5):
            try:
                write_lease_file()
                files.remove(lease_paths.pop(0))
            except Exception:
                log.exception("the lease in %s was not renewed", folder)

    renewal_thread = threading.Thread(
        target=renew_until_stopped, name="lease-renewal", daemon=True
    )
    write_lease_file()
    renewal_thread.start()
    try:
        for file_name in files.names(folder):
            holder_id, _, expiry = file_name.partition("-")
            if holder_id != run_id and time.time() < float(expiry):
                raise AlreadyRunning(f"another run holds {folder}/{file_name}")
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        for path in lease_paths:
            files.remove(path)
