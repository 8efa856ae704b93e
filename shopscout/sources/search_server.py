"""Publish documents to a search server through the Elasticsearch or OpenSearch bulk API."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from shopscout.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Index mappings for the document fields.
FIELD_TYPES = {
    "id": {"type": "long"},
    "name": {"type": "text", "analyzer": "cjk"},
    "tags": {"type": "text", "analyzer": "whitespace", "fielddata": True},
    "location": {"type": "geo_point", "ignore_malformed": True},
    "remark_score": {"type": "double"},
    "price_per_man": {"type": "integer"},
    "category_id": {"type": "long"},
    "category_name": {"type": "keyword"},
    "seller_id": {"type": "long"},
    "seller_remark_score": {"type": "double"},
    "seller_disabled_flag": {"type": "integer"},
}

_TIMEOUT_SECONDS = 30
_BULK_RESULT_COLUMNS = {
    "id": "bigint",
    "outcome": "string",
    "attempts": "int",
    "error": "string",
}


class SearchServerError(RuntimeError):
    """Raised when the server rejects a request or retries are exhausted."""


def send_over_http(request: Request) -> tuple[int, bytes]:
    """Send an HTTP request and return the response status and body."""
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class SearchServer:
    """Client for a single search index. At most ``connections`` tasks write to it concurrently."""

    url: str
    index: str = "shop"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    shards: int = 1
    connections: int = 16
    batch_size: int = 1000
    attempts: int = 6
    first_wait_seconds: float = 0.5
    send: Callable[[Request], tuple[int, bytes]] = send_over_http

    def create_index(self) -> None:
        """Create the index if it does not exist."""
        body = json.dumps(
            {
                "settings": {"number_of_shards": self.shards},
                "mappings": {"properties": FIELD_TYPES},
            }
        )
        for _ in self._patiently():
            status, response_body = self._call("PUT", "", body, "application/json")
            if (
                status == HTTPStatus.OK
                or b"resource_already_exists_exception" in response_body
            ):
                return
            _raise_unless_transient(status, response_body)

    def deliver(
        self, sources_by_id: Mapping[int, str | None]
    ) -> Iterator[tuple[int, str, int, str | None]]:
        """Bulk index a batch of JSON documents and yield ``(id, outcome, attempts, error)`` for each.

        A None source deletes the document. Only documents with transient failures are retried.
        """
        pending = dict(sources_by_id)
        for attempt in self._patiently():
            body = "".join(
                _format_bulk_action(key, source) for key, source in pending.items()
            )
            status, response_body = self._call(
                "POST", "/_bulk", body, "application/x-ndjson"
            )
            if status != HTTPStatus.OK:
                _raise_unless_transient(status, response_body)
                continue
            for key, item in zip(
                list(pending), json.loads(response_body)["items"], strict=True
            ):
                (result,) = item.values()
                if _is_transient(result["status"]):
                    continue
                outcome = "deleted" if pending.pop(key) is None else "stored"
                error = json.dumps(result["error"]) if "error" in result else None
                yield key, "refused" if error else outcome, attempt, error
            if not pending:
                return

    def _patiently(self) -> Iterator[int]:
        """Yield attempt numbers with exponential backoff, and raise once retries are exhausted."""
        for attempt in range(self.attempts):
            time.sleep(self.first_wait_seconds * 2 ** (attempt - 1) if attempt else 0)
            yield attempt + 1
        raise SearchServerError(
            f"index {self.index} stayed unavailable for {self.attempts} attempts"
        )

    def _call(
        self, method: str, path: str, body: str, content_type: str
    ) -> tuple[int, bytes]:
        url = f"{self.url.rstrip('/')}/{self.index}{path}"
        try:
            return self.send(
                Request(
                    url,
                    body.encode(),
                    {"Content-Type": content_type, **self.headers},
                    method=method,
                )
            )
        except (OSError, HTTPException) as error:
            return HTTPStatus.SERVICE_UNAVAILABLE, str(error).encode()


def publish(
    server: SearchServer, documents: DataFrame, covering: DataFrame | None = None
) -> DataFrame:
    """Eagerly upsert ``documents`` by ``id`` and delete IDs that appear only in ``covering``.

    Returns one row per ID with an ``outcome`` of stored, deleted or refused. Refused rows include
    the server's ``error``. Writes are idempotent, so task retries are safe.
    """
    actions = documents.select("id", to_json(struct("*")).alias("source"))
    if covering is not None:
        actions = actions.join(covering.select("id").distinct(), "id", "full")

    def send_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for start in range(0, len(pdf), server.batch_size):
                batch = pdf[start : start + server.batch_size]
                sources_by_id = dict(
                    zip(batch["id"].tolist(), batch["source"], strict=True)
                )
                yield pd.DataFrame(
                    server.deliver(sources_by_id), columns=list(_BULK_RESULT_COLUMNS)
                )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _BULK_RESULT_COLUMNS.items()
    )
    return materialize(
        actions.repartition(server.connections, "id").mapInPandas(
            send_partition, schema
        )
    )


def _format_bulk_action(key: int, source: str | None) -> str:
    if source is None:
        return json.dumps({"delete": {"_id": str(key)}}) + "\n"
    return json.dumps({"index": {"_id": str(key)}}) + f"\n{source}\n"


def _is_transient(status: int) -> bool:
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _raise_unless_transient(status: int, response_body: bytes) -> None:
    if not _is_transient(status):
        raise SearchServerError(
            f"the server answered {status}: {response_body.decode(errors='replace')}"
        )
