"""Send a DataFrame of requests from the executors, with rate limiting and retries."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.portal import transport as transport_module
from erari.portal.transport import Request, RetryingSender, Transport, is_accepted
from erari.workspace import materialize

# Pickle the transport module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(transport_module)

_PAYLOAD_COLUMN_TYPES = {"body": "string", "file": "binary"}
_RESULT_SCHEMA = "accepted boolean, http_status int, response binary, attempts int"
_SLOW_RESPONSE_SECONDS = 4
_SECONDS_PER_BATCH = 600
_UNTHROTTLED_BATCH_SIZE = 100_000
# Each key is hashed to a bucket, and a batch is a range of buckets.
_NUM_BUCKETS = 2**31 - 1
# A task flushes its buffered responses once they reach this size.
_MAX_BUFFER_BYTES = 32 << 20


@dataclass(frozen=True)
class RateLimit:
    """Rate limit and retry settings. ``requests_per_second`` is shared by all ``senders``; ``None`` is unlimited."""

    requests_per_second: float | None = 0.5
    senders: int | None = None
    attempts: int = 3
    backoff_seconds: float = 2.0
    batch_size: int | None = None

    def batch_count(self, num_requests: int) -> int:
        """Return the number of batches needed. By default, a rate-limited batch takes about ten minutes."""
        default_size = (
            self.requests_per_second * _SECONDS_PER_BATCH
            if self.requests_per_second
            else _UNTHROTTLED_BATCH_SIZE
        )
        return math.ceil(num_requests / max(self.batch_size or default_size, 1))

    def batches_of(
        self, requests: DataFrame, num_requests: int, key: str
    ) -> list[DataFrame]:
        """Split the requests into batches by the hash of ``key``."""
        num_batches = self.batch_count(num_requests)
        return (
            [requests] * num_batches
            if num_batches <= 1
            else split_into_batches(
                materialize(assign_buckets(requests, key)), num_batches
            )
        )

    def senders_on(self, cores: int) -> int:
        """Return the sender count. Defaults to all cores, or enough to sustain the rate limit with slow responses."""
        required_senders = (
            math.ceil(self.requests_per_second * _SLOW_RESPONSE_SECONDS)
            if self.requests_per_second
            else cores
        )
        return self.senders or min(cores, required_senders)


def assign_buckets(requests: DataFrame, key: str) -> DataFrame:
    """Hash ``key`` into the bucket column ``lot`` and sort each partition by it.

    Once stored, the result can be split into any number of batches.
    """
    return requests.withColumn(
        "lot", F.pmod(F.xxhash64(key), _NUM_BUCKETS)
    ).sortWithinPartitions("lot")


def split_into_batches(requests: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the stored output of :func:`assign_buckets` into roughly equal batches."""
    bucket_ranges = (
        (i * _NUM_BUCKETS // num_batches, (i + 1) * _NUM_BUCKETS // num_batches - 1)
        for i in range(num_batches)
    )
    return [
        requests.filter(F.col("lot").between(lower, upper)).drop("lot")
        for lower, upper in bucket_ranges
    ]


def send_requests(
    requests: DataFrame,
    transport: Transport,
    rate_limit: RateLimit,
    queue: str,
    order_by: str | None = None,
) -> DataFrame:
    """Send requests, replacing their payload with ``accepted``, ``http_status``, ``response`` and ``attempts``.

    Rows have the fields of a :class:`Request`. Rows with the same value in the ``queue`` column are sent
    by one task, sorted by ``order_by``. After a request fails, the rest of its queue is skipped with
    0 attempts. Rows are deduplicated on these two columns. Tasks stream through their queues, so queues
    may be of any length. The requests are sent every time the result is computed.
    """
    num_senders = rate_limit.senders_on(
        requests.sparkSession.sparkContext.defaultParallelism
    )
    interval = (
        1 / rate_limit.requests_per_second if rate_limit.requests_per_second else 0.0
    )
    max_attempts = rate_limit.attempts
    backoff = rate_limit.backoff_seconds
    metadata_schema = requests.drop(*_PAYLOAD_COLUMN_TYPES).schema
    metadata_columns = metadata_schema.names

    def add_results(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        result_types = {
            "accepted": pa.bool_(),
            "http_status": pa.int32(),
            "response": pa.binary(),
            "attempts": pa.int32(),
        }
        arrays = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*results), result_types.values())
        ]
        return pa.record_batch(
            [*batch.select(metadata_columns).columns, *arrays],
            [*metadata_columns, *result_types],
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = RetryingSender(
            transport,
            interval * num_senders,
            max_attempts,
            backoff,
            delay=interval * TaskContext.get().partitionId(),
        )
        failed_queue_id = None
        for batch in batches:
            results, buffered_bytes = [], 0
            for i, queue_id in enumerate(batch[queue].to_pylist()):
                if queue_id == failed_queue_id:
                    results.append((False, None, None, 0))
                else:
                    request = Request(
                        **{name: batch[name][i].as_py() for name in Request._fields}
                    )
                    response, attempts = sender.send(request)
                    failed_queue_id = (
                        None if is_accepted(request, response) else queue_id
                    )
                    body = response.body.encode(errors="surrogateescape")
                    results.append(
                        (failed_queue_id is None, response.status, body, attempts)
                    )
                    buffered_bytes += len(body)
                if buffered_bytes >= _MAX_BUFFER_BYTES or i + 1 == len(batch):
                    yield add_results(batch[i + 1 - len(results) : i + 1], results)
                    results, buffered_bytes = [], 0

    sort_keys = [queue, order_by] if order_by else [queue]
    partitioned = (
        requests.repartition(num_senders, queue)
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _PAYLOAD_COLUMN_TYPES.items()
        if name not in requests.columns
    }
    return partitioned.withColumns(missing_columns).mapInArrow(
        send_partition, f"{metadata_schema.toDDL()}, {_RESULT_SCHEMA}"
    )
