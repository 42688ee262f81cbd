"""Shuffle large numbers of small integer records by batching them into compressed packets.

As a Spark row, a record of three numbers costs 36 bytes and about a microsecond. Operators that
emit roughly one record per word instead pack many records into each row in a columnar format.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData

from candlewick.llm.buffers import mix, run_starts

Records = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 1 << 20
# Split each batch of records into at most this many packets, so that packets do not get too small.
FAN_OUT = 512

_PACKET_SCHEMA = "bucket long, salt long, payload binary"


def shuffle_records(
    rows: DataFrame | GroupedData,
    to_records: Callable[[pa.RecordBatch | pa.Table], Iterable[Records]],
    key: Sequence[str],
    buckets: int,
    combine: Callable[[Records], Records] = dict,
) -> GroupedData:
    """Convert batches or groups of rows to records and return packets grouped by key bucket.

    ``combine`` is a map-side combiner, applied before records are shuffled. With more than
    ``FAN_OUT`` buckets the shuffle runs in several stages, each narrowing the bucket range that a
    packet covers. Partitioning never depends on input row order, so failed tasks are safe to retry.
    """
    fan_out, spans = FAN_OUT, [1]
    while spans[0] * fan_out < buckets:
        spans.insert(0, spans[0] * fan_out)

    def partition_records(span: int, records: Records) -> pa.RecordBatch:
        records = combine(records)
        hashes = mix(*(records[name] for name in key))
        targets = assign_buckets(hashes, buckets) // span
        order = np.argsort((targets % fan_out).astype(np.uint16), kind="stable")
        offsets = np.flatnonzero(run_starts(targets[order]))
        payloads = [
            serialize_records(select(records, order[start:end]))
            for start, end in pairwise([*offsets, len(order)])
        ]
        salts = assign_buckets(mix(np.add.reduceat(hashes[order], offsets)), span)
        columns = [targets[order[offsets]], salts, pa.array(payloads, pa.binary())]
        return pa.record_batch(columns, ["bucket", "salt", "payload"])

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(partial(partition_records, spans[0]), to_records(batch))

    def repartition_groups(
        groups: GroupedData, read_records: Callable, span: int
    ) -> DataFrame:
        def partition_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [partition_records(span, records) for records in read_records(group)]
            )

        return groups.applyInArrow(partition_group, _PACKET_SCHEMA)

    if isinstance(rows, GroupedData):
        packets = repartition_groups(rows, to_records, spans[0])
    else:
        packets = rows.sortWithinPartitions(*rows.columns).mapInArrow(
            partition_batches, _PACKET_SCHEMA
        )
    for span in spans[1:]:
        packets = repartition_groups(
            packets.groupBy("bucket", "salt"),
            lambda group: [read_shuffled_records(group)],
            span,
        )
    return packets.groupBy("bucket")


def read_shuffled_records(packets: pa.Table) -> Records:
    """Read the records from one group of packets produced by :func:`shuffle_records`."""
    return deserialize_records(*packets["payload"].to_pylist())


def estimate_num_buckets(num_records: int) -> int:
    """Estimate how many buckets are needed for each bucket's records to fit in task memory."""
    return num_records // RECORDS_PER_BUCKET + 1


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so that sorted hashes yield sorted bucket ids."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(buckets) >> shift).view(np.int64)


def select(records: Records, rows: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[rows] for name, column in records.items()}


def serialize_records(records: Records) -> bytes:
    """Serialize records to a small Parquet file, using byte stream split for better compression."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(records),
        sink,
        compression="zstd",
        column_encoding="BYTE_STREAM_SPLIT",
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_records(*payloads: bytes) -> Records:
    """Deserialize and concatenate the records from one or more packet payloads."""
    files = (pq.ParquetFile(pa.BufferReader(payload)) for payload in payloads)
    tables = [file.read(use_threads=False) for file in files]
    table = pa.concat_tables(tables, promote_options="permissive")
    return {name: table[name].to_numpy() for name in table.column_names}
