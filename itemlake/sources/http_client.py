"""The requests that one task makes to a live feed.

A feed serves its highest id at ``maxitem.json`` and each item at ``item/ID.json`` below a base URL.
"""

import secrets
import sys
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import islice
from queue import LifoQueue
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

from itemlake.schemas import RESPONSE_SCHEMA

# Tasks carry this module with them, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES_PER_BATCH = 1000
REQUEST_ERRORS = (OSError, HTTPException)


def generate_run_key() -> int:
    """A random number that keeps the response ids of one run apart from those of all others."""
    return secrets.randbits(63)


@dataclass(frozen=True)
class FeedClient:
    """Each task keeps up to ``concurrency`` connections open and rests ``delay`` seconds after a request on each.

    The load on the feed is therefore at most ``concurrency`` times the number of running tasks.
    """

    base_url: str
    concurrency: int = 32
    delay: float = 0.0
    timeout: float = 10.0

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError(f"not an http(s) URL: {self.base_url}")

    def max_id(self) -> int | None:
        """The feed's highest id, or None if it does not answer with one."""
        with closing(self._connect()) as connection:
            body, error = self._get(connection, "maxitem.json")
        return int(body) if error is None and body.strip().isdecimal() else None

    def fetch(self, ids: Iterable[int], run_key: int) -> Iterator[pa.RecordBatch]:
        """One response per id, in order. A failed request becomes a response with an error.

        Responses are numbered from the id and a :func:`new_run_key`, so a task that runs again repeats its numbers.
        """
        idle, remaining = LifoQueue(), iter(ids)
        task = TaskContext.get()
        worker_id = task.partitionId() if task else 0

        def request(item_id: int) -> dict:
            connection = idle.get()
            try:
                return self._response(connection, item_id) | {
                    "response_id": run_key ^ item_id,
                    "worker_id": worker_id,
                }
            finally:
                time.sleep(self.delay)
                idle.put(connection)

        with ExitStack() as connections, ThreadPoolExecutor(
            self.concurrency
        ) as threads:
            for _ in range(self.concurrency):
                idle.put(connections.enter_context(closing(self._connect())))
            while batch := list(islice(remaining, RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(
                    list(threads.map(request, batch)), to_arrow_schema(RESPONSE_SCHEMA)
                )

    def _connect(self) -> HTTPConnection:
        address = urlsplit(self.base_url)
        connection_type = (
            HTTPSConnection if address.scheme == "https" else HTTPConnection
        )
        return connection_type(address.netloc, timeout=self.timeout)

    def _response(self, connection: HTTPConnection, item_id: int) -> dict:
        started_at = datetime.now(timezone.utc)
        payload, error = self._get(connection, f"item/{item_id}.json")
        return {
            "request_id": item_id,
            "payload": payload,
            "error": error,
            "started_at": started_at,
            "finished_at": datetime.now(timezone.utc),
        }

    def _get(
        self, connection: HTTPConnection, resource: str
    ) -> tuple[str | None, str | None]:
        """The body and the error of one request."""
        try:
            connection.request(
                "GET", f"{urlsplit(self.base_url).path.rstrip('/')}/{resource}"
            )
            answer = connection.getresponse()
            body = answer.read().decode(errors="replace")
        except REQUEST_ERRORS as failure:
            # A closed connection opens itself again for the next request.
            connection.close()
            return None, f"{type(failure).__name__}: {failure}"
        return body, None if 200 <= answer.status < 300 else f"HTTP {answer.status}"
