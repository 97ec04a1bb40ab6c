"""Live and recorded access to the weather service.

A *transport* takes a DataFrame of requests (``run_id``, ``location_id``, ``request_url``) and returns exactly one row
per request, in the response schema. A *response source* gives an ingest job the responses for a DataFrame of runs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.schemas import RESPONSE, to_ddl
from isohyet.sources.http import ConnectionPool, RequestSender, answer_requests

Transport = Callable[[DataFrame], DataFrame]
ResponseSource = Callable[[DataFrame, DataFrame], DataFrame]

REQUEST_KEY = ["run_id", "location_id"]


@dataclass(frozen=True)
class LiveTransport:
    """A transport that sends requests from the executors, without retries.

    Each task sends about ``requests_per_task`` requests, which bounds the work repeated if it is lost, over up to
    ``connections`` persistent connections. Concurrent tasks share the ``requests_per_second`` rate limit equally.
    """

    connections: int = 4
    requests_per_second: float = 50
    requests_per_task: int = 500
    timeout_seconds: float = 60
    send: RequestSender = field(default_factory=ConnectionPool)

    def __call__(self, requests: DataFrame) -> DataFrame:
        num_tasks = max(math.ceil(requests.count() / self.requests_per_task), 1)
        concurrent_tasks = min(
            num_tasks, requests.sparkSession.sparkContext.defaultParallelism
        )
        fetch_responses = partial(
            answer_requests,
            send=self.send,
            timeout_seconds=self.timeout_seconds,
            connections=self.connections,
            pause_seconds=concurrent_tasks / self.requests_per_second,
        )
        partitioned_requests = requests.select(*REQUEST_KEY, "request_url").repartition(
            num_tasks, *REQUEST_KEY
        )
        return partitioned_requests.mapInPandas(fetch_responses, to_ddl(RESPONSE))


@dataclass(frozen=True)
class RecordedTransport:
    """A transport that replays the earliest recorded response to each request, simulating a client without retries."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        response = F.struct("fetched_at", "http_status", "response_body")
        first_responses = self.responses.groupBy(*REQUEST_KEY).agg(
            F.min_by(response, F.struct("fetched_at", "response_id")).alias("answer")
        )
        return requests.join(first_responses, REQUEST_KEY, "left").select(
            *REQUEST_KEY, "request_url", "answer.*"
        )


@dataclass(frozen=True)
class RecordedResponses:
    """A response source that replays all recorded responses for the runs and locations, including repeated requests."""

    responses: DataFrame

    def __call__(self, runs: DataFrame, locations: DataFrame) -> DataFrame:
        return self.responses.join(runs, "run_id", "left_semi").join(
            locations, "location_id", "left_semi"
        )
