"""Corpus-wide n-gram aggregation without shuffling one row per n-gram.

Texts are hash-partitioned once into *shards* of a few megabytes. Each shard pre-aggregates its
n-grams and sends them to the shards that own their hashes, which merge the entries and send the
relevant totals back. A shard sends each n-gram once, regardless of its frequency. Entries with the
same destination are batched into one compressed row, at three to nine bytes per entry.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tripgrid.functions.sql import exprs
from tripgrid.kernels import ragged
from tripgrid.llm.kernels.hashing import SortedHashIndex

SHARD_BYTES = "spark.tripgrid.llm.shardBytes"
FAN_OUT = "spark.tripgrid.llm.fanOut"

# Row size estimate for the shard count. The fixed overhead limits empty texts per shard.
ROW_BYTES = "coalesce(octet_length(text), 0) + 64"

Entries = dict[str, np.ndarray]

_ROUTING_DTYPES = {"key": np.uint64, "sender": np.int32, "receiver": np.int32}
_MESSAGE_SCHEMA = "shard int, n_entries int, body binary"
_SHARDS_PER_TASK = 16


class Load(NamedTuple):
    """Total text size, whether any row is duplicated, and whether one row's copies fill a shard."""

    n_bytes: int
    has_repeats: bool
    has_hot_row: bool

    @classmethod
    def of(cls, df: DataFrame, *partition_cols: str) -> "Load":
        """Compute size and skew from ``n_bytes``. Rows equal on ``partition_cols`` are duplicates."""
        bytes_by_key = df.groupBy(xxhash64(*partition_cols)).agg(
            *exprs("sum(n_bytes) AS total", "sum(n_bytes) - max(n_bytes) AS repeated")
        )
        summary = bytes_by_key.selectExpr(
            "coalesce(sum(total), 0)", "coalesce(max(repeated), 0)"
        )
        n_bytes, max_duplicate_bytes = summary.first()
        return cls(
            n_bytes, max_duplicate_bytes > 0, max_duplicate_bytes > _shard_bytes(df)
        )


class KeyTotals(NamedTuple):
    """Serialized per-key totals, routed back to the shards that sent those keys."""

    parcels: DataFrame
    post: "_Post"


class ShardTotals(NamedTuple):
    """The totals returned to one shard, sorted by key."""

    keys: SortedHashIndex
    values: Entries


class Shards:
    """A DataFrame with ``n_bytes`` of text, hash-partitioned into shards by ``partition_cols``.

    All passes of a query reuse the same shuffle. Shard assignment depends only on the row, so a
    pass that is retried after an executor is lost sees the same shards.
    """

    def __init__(self, df: DataFrame, n_bytes: int, *partition_cols: str):
        conf = df.sparkSession.conf
        self._count = max(-(-n_bytes // _shard_bytes(df)), 1)
        self._fan_out = int(conf.get(FAN_OUT, "4096"))
        default_tasks = min(
            int(conf.get("spark.sql.shuffle.partitions")), 4 * self._count
        )
        self._n_tasks = max(default_tasks, self._count // _SHARDS_PER_TASK)
        shard = pmod(xxhash64(*partition_cols), lit(self._count)).cast("int")
        self._rows = df.withColumn("shard", shard).repartition(self._n_tasks, "shard")
        # Keep enough leading hash bits that only a few n-grams per thousand collide.
        self.short_key_mask = np.uint64(2**64 - 2 ** max(58 - n_bytes.bit_length(), 0))

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        given: KeyTotals | None = None,
    ) -> DataFrame:
        """Call ``func`` with each shard's rows and, if ``given`` is set, its ``ShardTotals``."""
        shards = self._rows.groupBy("shard")
        if given is None:
            return shards.applyInArrow(lambda rows: func(rows), schema)
        router = given.post

        def apply_with_totals(rows: pa.Table, messages: pa.Table) -> pa.Table:
            entries = _sort_by_key(router.unpack(messages))
            return func(rows, ShardTotals(SortedHashIndex(entries["key"]), entries))

        return shards.cogroup(given.parcels.groupBy("shard")).applyInArrow(
            apply_with_totals, schema
        )

    def add_up(
        self,
        build_entries: Callable[..., Entries],
        measures: Mapping[str, tuple[type, np.ufunc]],
        reply_filter: Callable[[Entries, Entries], np.ndarray],
        given: KeyTotals | None = None,
    ) -> KeyTotals:
        """Aggregate measures by key across the whole corpus.

        ``build_entries`` is called like ``func`` in ``map``. It returns a shard's distinct hashes
        as ``key``, plus one column per measure. ``measures`` maps each name to its dtype and reduce
        function. A total is sent back to a shard if ``reply_filter(shard_entry, total)`` is true.
        """
        dtypes = {name: dtype for name, (dtype, _) in measures.items()}
        n_shards = self._count
        router = _Post(self._count, self._fan_out, dtypes)

        def emit_partials(rows: pa.Table, *shard_totals: ShardTotals) -> pa.Table:
            entries = build_entries(rows, *shard_totals)
            shard = rows["shard"][0].as_py()
            receiver = (entries["key"] >> 32) * np.uint64(n_shards) >> 32
            route = {"sender": np.full(len(receiver), shard), "receiver": receiver}
            return router.pack(entries | route, shard, hop=0)

        def merge_partials(messages: pa.Table) -> pa.Table:
            entries = _sort_by_key(router.unpack(messages))
            starts = ragged.run_starts(entries["key"])
            sizes = ragged.run_lengths(starts, len(entries["key"]))
            totals = {
                name: np.repeat(reducer.reduceat(entries[name], starts), sizes)
                for name, (_, reducer) in measures.items()
            }
            route = {"sender": entries["receiver"], "receiver": entries["sender"]}
            replies = _take(
                entries | totals | route, np.flatnonzero(reply_filter(entries, totals))
            )
            return router.pack(replies, messages["shard"][0].as_py(), hop=0)

        partials = self._deliver(
            self.map(emit_partials, _MESSAGE_SCHEMA, given), router
        )
        return KeyTotals(
            self._deliver(self._per_shard(partials, merge_partials), router), router
        )

    def _deliver(self, messages: DataFrame, router: "_Post") -> DataFrame:
        for hop in range(1, router.n_hops):
            messages = self._per_shard(messages, router.relay(hop))
        return messages

    def _per_shard(
        self, messages: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        partitioned = messages.repartition(self._n_tasks, "shard")
        return partitioned.groupBy("shard").applyInArrow(func, _MESSAGE_SCHEMA)


class _Post:
    """Routes entries between shards, serializing them into one message per next-hop shard.

    With more than ``fan_out`` shards, direct messages would be nearly empty. Entries are then
    routed over several hops, each of which resolves one digit of the receiver's shard id.
    """

    def __init__(self, n_shards: int, fan_out: int, dtypes: Mapping[str, type]):
        self.n_hops = max(math.ceil(math.log(n_shards, fan_out)), 1)
        self._base = math.floor(n_shards ** (1 / self.n_hops)) + 1
        self._types = {
            name: np.dtype(dtype) for name, dtype in (_ROUTING_DTYPES | dtypes).items()
        }

    def pack(self, entries: Entries, shard: int, hop: int) -> pa.Table:
        entries = {
            name: np.asarray(entries[name], dtype)
            for name, dtype in self._types.items()
        }
        stride = self._base**hop
        digits = (entries["receiver"] // stride % self._base).astype(
            np.min_scalar_type(self._base)
        )
        order = np.argsort(digits, kind="stable")
        # Split columns into byte planes so that bytes which rarely vary compress well.
        columns = _take(entries, order).values()
        planes = [
            column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
        ]
        starts = ragged.run_starts(digits[order])
        sizes = ragged.run_lengths(starts, len(order))
        codec = pa.Codec("zstd")
        bodies = [
            codec.compress(
                b"".join(p[:, start:end].tobytes() for p in planes), asbytes=True
            )
            for start, end in zip(starts, starts + sizes)
        ]
        digit_deltas = (
            digits[order[starts]].astype(np.int64) - shard // stride % self._base
        )
        return pa.table(
            {
                "shard": pa.array(shard + digit_deltas * stride, pa.int32()),
                "n_entries": pa.array(sizes, pa.int32()),
                "body": pa.array(bodies, pa.binary()),
            }
        )

    def unpack(self, messages: pa.Table) -> Entries:
        bounds = ragged.sizes_to_offsets(
            [dtype.itemsize for dtype in self._types.values()]
        )
        offsets = ragged.sizes_to_offsets(ragged.to_numpy(messages["n_entries"]))
        planes = np.empty((bounds[-1], offsets[-1]), np.uint8)
        codec = pa.Codec("zstd")
        for body, start, end in zip(messages["body"].to_pylist(), offsets, offsets[1:]):
            chunk = planes[:, start:end]
            chunk[:] = np.frombuffer(
                codec.decompress(body, chunk.size), np.uint8
            ).reshape(chunk.shape)
        return {
            name: np.stack(planes[start:end], axis=1).ravel().view(dtype)
            for (name, dtype), start, end in zip(
                self._types.items(), bounds, bounds[1:]
            )
        }

    def relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: self.pack(
            self.unpack(messages), messages["shard"][0].as_py(), hop
        )


def _shard_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHARD_BYTES, str(3 * 2**20)))


def _take(entries: Entries, indices: np.ndarray) -> Entries:
    return {name: column.take(indices) for name, column in entries.items()}


def _sort_by_key(entries: Entries) -> Entries:
    return _take(entries, np.argsort(entries["key"]))
