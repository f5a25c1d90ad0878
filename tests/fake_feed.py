"""A fake feed client backed by a local directory, so tests need no HTTP server."""

import sys
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from pyspark import cloudpickle

from itemlake.sources.http_client import FeedClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeFeedConnection:
    """Item 2 times out, 3 is refused, 4 does not exist and all others do. Requests are noted in ``requests.txt``."""

    folder: Path
    resource: str = ""

    def request(self, method: str, resource: str) -> None:
        self.resource = resource
        with open(self.folder / "requests.txt", "a") as request_log:
            request_log.write(f"{resource}\n")

    def getresponse(self) -> BytesIO:
        name = Path(self.resource).stem
        if name == "2":
            raise TimeoutError("timed out")
        if name == "maxitem":
            status = 200
            body = (self.folder / "maxitem.json").read_text()
        else:
            status, body = {"3": (503, "busy"), "4": (200, "null")}.get(
                name, (200, f'{{"id":{name}}}')
            )
        response = BytesIO(body.encode())
        response.status = status
        return response

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class FakeFeedClient(FeedClient):
    folder: Path = Path()

    def set_max_id(self, max_id: object) -> None:
        (self.folder / "maxitem.json").write_text(f"{max_id}\n")

    def requested_ids(self) -> list[int]:
        resources = (self.folder / "requests.txt").read_text().split()
        return sorted(
            int(Path(resource).stem)
            for resource in resources
            if resource.startswith("/v0/item/")
        )

    def _connect(self) -> FakeFeedConnection:
        return FakeFeedConnection(self.folder)
