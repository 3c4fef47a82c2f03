"""Model parameters stored as a table of short vectors that may grow with the corpus.

Each lane (a group of rows trained or scored together) reads and updates only the vectors of its own
symbols. A table within the size threshold is broadcast; a larger one is joined to the lanes and
never collected. Vectors are quantized to integers, so their sums are independent of summation
order. A missing row is treated as a zero vector.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from cytotally.functions.sql import extend
from cytotally.llm.bundles import bundle_rows, explode_bundles
from cytotally.sources.scratch import materialize_compact
from cytotally.sources.tables import small_table

VECTOR_DIM = 16
UPDATES_SCHEMA = "bucket long, symbol array<long>, vector array<binary>"

# Config key for the maximum table size to broadcast, in bytes.
BROADCAST_SETTING = "spark.cytotally.modelBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

_QUANTIZATION_STEP = np.float32(2.0**-10)
_ROWS_SCHEMA = "symbol long, vector binary"
_REQUESTS_SCHEMA = "bucket long, symbol array<long>, lane long"
_RESPONSES_SCHEMA = "lane long, symbol array<long>, vector array<binary>"
_PACKED_VECTOR_TYPE = pa.binary(2 * VECTOR_DIM)
_ROW_BYTES = 12 + _PACKED_VECTOR_TYPE.byte_width

LaneFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class ParameterTable:
    """A distributed table whose ``rows`` map each ``symbol`` to its ``vector``."""

    rows: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> ParameterTable:
        """Create an empty table, in which every vector is implicitly zero."""
        return cls(small_table(spark, [], _ROWS_SCHEMA))

    def map_lanes(
        self,
        lanes: DataFrame,
        common_symbols: np.ndarray,
        func: LaneFunction,
        schema: str,
        n_buckets: int,
    ) -> DataFrame:
        """Call ``func`` with each ``lane``'s rows, its sorted symbols and their vectors.

        A lane's symbols are ``common_symbols`` plus those in its ``symbol`` array column.
        """

        def get_symbols(rows: pa.Table) -> np.ndarray:
            lane_symbols = pc.list_flatten(rows["symbol"]).unique().to_numpy()
            return np.sort(np.append(common_symbols, lane_symbols))

        def build_requests(rows: pa.Table) -> pa.Table:
            symbols = get_symbols(rows)
            requests = pa.table({"bucket": symbols % n_buckets, "symbol": symbols})
            return bundle_rows(requests, "bucket", lane=rows["lane"][0].as_py())

        def process_lane(rows: pa.Table, parameters: pa.Table) -> pa.Table:
            symbols = get_symbols(rows)
            vectors = _look_up_vectors(symbols, parameters).fill_null(
                bytes(_PACKED_VECTOR_TYPE.byte_width)
            )
            return func(rows, symbols, _unpack(vectors) * _QUANTIZATION_STEP)

        spark = lanes.sparkSession
        by_lane = lanes.groupBy("lane")
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        if self.rows.count() * _ROW_BYTES <= broadcast_threshold:
            broadcast_table = spark.sparkContext.broadcast(self.rows.toArrow())
            return by_lane.applyInArrow(
                lambda rows: process_lane(rows, broadcast_table.value), schema
            )
        requests = (
            lanes.select("lane", "symbol")
            .groupBy("lane")
            .applyInArrow(build_requests, _REQUESTS_SCHEMA)
        )
        cogrouped = requests.groupBy("bucket").cogroup(self._by_bucket(n_buckets))
        joined = by_lane.cogroup(
            cogrouped.applyInArrow(_serve_requests, _RESPONSES_SCHEMA).groupBy("lane")
        )
        return joined.applyInArrow(
            lambda rows, responses: process_lane(rows, explode_bundles(responses)),
            schema,
        )

    def updated(self, updates: DataFrame, n_buckets: int) -> ParameterTable:
        """Return a new table with the mean of each symbol's ``updates`` added to its vector."""
        cogrouped = updates.groupBy("bucket").cogroup(self._by_bucket(n_buckets))
        return ParameterTable(
            materialize_compact(cogrouped.applyInArrow(_apply_updates, _ROWS_SCHEMA))
        )

    def _by_bucket(self, n_buckets: int) -> GroupedData:
        return extend(self.rows, bucket=f"pmod(symbol, {n_buckets})").groupBy("bucket")


def bundle_updates(symbols: np.ndarray, deltas: np.ndarray, n_buckets: int) -> pa.Table:
    """Quantize a lane's ``deltas`` for its ``symbols`` and bundle them by bucket for ``updated``."""
    columns = {
        "bucket": symbols % n_buckets,
        "symbol": symbols,
        "vector": _pack(deltas / _QUANTIZATION_STEP),
    }
    return bundle_rows(pa.table(columns), "bucket")


def _look_up_vectors(
    symbols: np.ndarray | pa.ChunkedArray, rows: pa.Table
) -> pa.ChunkedArray:
    return rows["vector"].take(pc.index_in(symbols, rows["symbol"].combine_chunks()))


def _serve_requests(requests: pa.Table, rows: pa.Table) -> pa.Table:
    lookups = explode_bundles(requests.drop_columns("bucket"))
    responses = lookups.append_column(
        "vector", _look_up_vectors(lookups["symbol"], rows)
    )
    return bundle_rows(responses.drop_null(), "lane")


def _apply_updates(bundles: pa.Table, rows: pa.Table) -> pa.Table:
    updates = explode_bundles(bundles)
    existing_symbols = rows["symbol"].to_numpy()
    updated_symbols = updates["symbol"].to_numpy()
    symbols, inverse_idx = np.unique(
        np.append(updated_symbols, existing_symbols), return_inverse=True
    )
    update_idx, existing_idx = np.split(inverse_idx, [len(updated_symbols)])
    sums = [
        np.bincount(update_idx, column, len(symbols))
        for column in _unpack(updates["vector"]).T
    ]
    vectors = (sums / np.bincount(update_idx, minlength=len(symbols)).clip(min=1)).T
    vectors[existing_idx] += _unpack(rows["vector"])
    return pa.table({"symbol": symbols, "vector": _pack(vectors)})


def _pack(vectors: np.ndarray) -> pa.Array:
    quantized = np.rint(vectors).clip(-32767, 32767).astype("<i2")
    buffers = [None, pa.py_buffer(quantized.tobytes())]
    return pa.Array.from_buffers(_PACKED_VECTOR_TYPE, len(vectors), buffers).cast(
        pa.binary()
    )


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    packed = column.cast(_PACKED_VECTOR_TYPE).combine_chunks()
    quantized = np.frombuffer(packed.buffers()[1] or b"", "<i2")
    return quantized[VECTOR_DIM * packed.offset :][: VECTOR_DIM * len(packed)].reshape(
        -1, VECTOR_DIM
    )
