"""Output tables stored as numbered Parquet folders, for clusters without a transactional table format.

Each write adds one folder, named after the micro-batch or run that produced it. Writes are idempotent,
and a replayed batch can read a table as it was before that batch. Batch IDs are only meaningful
within one stream, so each table records its writer and rejects all others.

A job may ``discard`` intermediate folders that it wrote during the current run. Nothing else is ever
deleted; ``superseded`` lists the folders that a retention job can safely drop.
"""

from collections.abc import Callable, Container, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, isnull, lit
from pyspark.sql.types import LongType, StructType

from hoptrail.functions.columns import isin_large, align_to_schema
from hoptrail.model import extend_schema
from hoptrail.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_on,
    json_bytes,
    prefilter_by_keys,
    split_by_key_frequency,
    union_all,
)
from hoptrail.operators.ranking import last_per_key
from hoptrail.sinks.folders import (
    claim_folder,
    exists,
    folder_bytes,
    list_folders,
    publish_folder,
)
from hoptrail.sources.files import stream_files

# A keyed table rewrites a folder only once the newer changes reach this fraction of its size.
REWRITE_RATIO = 0.25
# A lookup that spans more cells (key buckets) than this does a full scan instead of using an IN filter.
MAX_NAMED_CELLS = 50_000

_BATCH = "batch"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# The batch ID under which a keyed table stores its seed rows.
_SEED_BATCH_ID = -1
# Spark sets this property while a batch handler runs. It is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class _Table:
    """Base class for tables stored as ``<kind>_<batch_id>`` folders that share one path and schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._writer: str | None = None
        self._removers: dict[str, Callable[[], object]] = {}

    def discard(self, paths: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this instance did not write."""
        for path in paths:
            if delete_folder := self._removers.pop(path, None):
                delete_folder()

    def _claim(self) -> None:
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        writer_id = f"stream-{query_id}" if query_id else "batch-job"
        if writer_id != self._writer:
            claim_folder(self.spark, self.path, writer_id)
            self._writer = writer_id

    def _numbers(self, kind: str, before: int | None = None) -> list[int]:
        names = list_folders(self.spark, self.path, f"{kind}_")
        batch_ids = sorted(int(name.removeprefix(f"{kind}_")) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _paths(self, kind: str, batch_ids: Iterable[int]) -> list[str]:
        return [f"{self.path}/{_folder_name(kind, batch_id)}" for batch_id in batch_ids]

    def _publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        if delete_folder := publish_folder(df, self.path, name, partition_by):
            self._removers[f"{self.path}/{name}"] = delete_folder

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return align_to_schema(self.spark.range(0).select(), schema).limit(0)
        return (
            self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())
        )


def _folder_name(kind: str, *batch_ids: int) -> str:
    return "_".join([kind, *(f"{batch_id:010d}" for batch_id in batch_ids)])


class AppendTable(_Table):
    """An append-only table with one folder per batch. It can also be read as a stream."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been written."""
        self._claim()
        self._publish(
            df.select(*self.schema.fieldNames()), _folder_name(_BATCH, batch_id)
        )

    def batches(self) -> list[int]:
        """Return the IDs of all written batches."""
        return self._numbers(_BATCH)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been written, without listing the other batches."""
        return exists(self.spark, *self._paths(_BATCH, [batch_id]))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self.read_batches(self._numbers(_BATCH, before))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches."""
        return self._load(self._paths(_BATCH, batch_ids), self.schema)

    def discard_batches(self, batch_ids: Iterable[int]) -> None:
        """Call ``discard`` on the folders of the given batches."""
        self.discard(self._paths(_BATCH, batch_ids))

    def stream(self) -> DataFrame:
        """Read the table as a stream of complete batches, in write order."""
        # Files arrive in modification time order, so Spark can safely evict old entries from its seen-files cache.
        return stream_files(
            self.spark,
            f"{self.path}/{_BATCH}_*",
            self.schema,
            options={"maxFileAge": "30d"},
        )


class PartitionedTable(_Table):
    """An append-only table with one ``batch=<batch_id>`` folder per batch, each partitioned by ``column``.

    Filters on that column prune partitions. The table can extend an existing ``AppendTable`` at the same path.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, column: str
    ):
        super().__init__(spark, path, schema)
        self.column = column

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it already exists. Row order is preserved if ``column`` is the leading sort key."""
        self._claim()
        if batch_id not in self._numbers(_BATCH):
            self._publish(
                df.select(*self.schema.fieldNames()),
                f"{_BATCH}={batch_id}",
                [self.column],
            )

    def read(self, before: int) -> DataFrame:
        """Read the batches with an ID less than ``before``."""
        return self.read_batches(range(before))

    def read_batches(self, batch_ids: Container[int]) -> DataFrame:
        """Read the given batches, skipping any that have not been written."""
        names = list_folders(self.spark, self.path, f"{_BATCH}=")
        paths = [
            f"{self.path}/{name}"
            for name in names
            if int(name.removeprefix(f"{_BATCH}=")) in batch_ids
        ]
        unpartitioned_ids = [
            batch_id for batch_id in self._numbers(_BATCH) if batch_id in batch_ids
        ]
        df = self._load(self._paths(_BATCH, unpartitioned_ids), self.schema)
        if paths:
            partitioned_df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            df = union_all(df, partitioned_df.select(*self.schema.fieldNames()))
        return df


class SnapshotTable(_Table):
    """A table that is overwritten in full. Readers see the previous snapshot until the new one is complete."""

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as a new snapshot under ``batch_id``, which defaults to the next batch ID."""
        self._claim()
        name = _folder_name(
            _SNAPSHOT, self.next_batch() if batch_id is None else batch_id
        )
        self._publish(df.select(*self.schema.fieldNames()), name, partition_by)

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest snapshot, or 0 for a new table."""
        return max(self._numbers(_SNAPSHOT), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch ID less than ``before``."""
        return self._load(
            self._paths(_SNAPSHOT, self._numbers(_SNAPSHOT, before)[-1:]), self.schema
        )

    def superseded(self) -> list[str]:
        """Return the folders no longer needed by readers or by a replay of the last batch."""
        return self._paths(_SNAPSHOT, self._numbers(_SNAPSHOT)[:-2])


class _Layer(NamedTuple):
    """A keyed table folder that holds the merged result of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    Each upsert writes only its own rows, as a new delta layer. Every ``compact_every`` batches the newer
    layers are compacted, stopping at the first layer that is still much larger than their combined size.
    This keeps the layer count low and rewrites each row only a logarithmic number of times.

    For each key, the row with the highest ``version`` is kept, with ties going to the latest batch. If
    ``present`` is given, a row for which it is false acts as a tombstone. ``cell`` is a numeric bucket ID
    derived from the key and shared by keys that are looked up together. If it is given, layers are sorted
    by it, and a lookup reads only the Parquet pages that contain the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str] = (),
        present: Column | None = None,
        compact_every: int = 50,
        cell: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = list(version)
        self.present = lit(True) if present is None else present
        self.compact_every = compact_every
        self.cell = cell

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with a copy of ``df``, whose rows any upsert overrides. Later calls are no-ops."""
        if not self._live():
            self._write(
                self._stamped(align_to_schema(df, self.schema), _SEED_BATCH_ID),
                _folder_name(_SNAPSHOT, _SEED_BATCH_ID),
            )

    def upsert(self, df: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Upsert a batch. If the table has no ``version``, keys must be unique within the batch.

        If this triggers a full compaction, rows for which ``keep`` is false are dropped.
        """
        self._claim()
        if self.version:
            df = last_per_key(df, self.key, self.version)
        if not self._live(before=batch_id):
            df = self._without_needless_hiding(df)
        self._write(self._stamped(df, batch_id), _folder_name(_CHANGES, batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            sizes = [folder_bytes(self.spark, layer.path) for layer in self._live()]
            compactable_indexes = [
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= REWRITE_RATIO * size
            ]
            self.compact(keep, spare=min(compactable_indexes, default=len(sizes)))

    def compact(self, keep: Column | None = None, spare: int = 0) -> None:
        """Merge all but the ``spare`` oldest layers into one, dropping superseded versions."""
        layers = self._live()[spare:]
        if len(layers) < 2:
            return
        df = self._winners(self._stored(layers))
        name = _folder_name(_CHANGES, layers[0].first, layers[-1].last)
        if not spare:
            df = self._without_needless_hiding(df)
            name = _folder_name(_SNAPSHOT, layers[-1].last)
            df = df if keep is None else df.filter(keep)
        self._write(df if self.cell is None else df.repartitionByRange("_cell"), name)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were prior to batch ``before``.

        Only the delta layers are deduplicated. Filters are pushed down to the base layer, which isn't shuffled as
        long as the changed keys fit in a broadcast. Above that limit, only keys stored more than once are deduplicated.
        """
        layers = self._live(before)
        base_df = self._stored(layers[:1])
        if len(layers) < 2:
            return self._visible(base_df)
        delta_df = self._stored(layers[1:])
        version_col = self.version[0] if self.version else "_batch"
        key_bytes, min_version, has_null = delta_df.agg(
            json_bytes(*self.key), F.min(version_col), bool_or(isnull(version_col))
        ).first()

        unique_key_dfs = []
        if key_bytes > MAX_BROADCAST_BYTES:
            unique_key_dfs, duplicate_key_dfs = split_by_key_frequency(
                base_df, delta_df, self.key, most=1
            )
            if not duplicate_key_dfs:
                return self._visible(union_all(*unique_key_dfs))
            base_df, delta_df = duplicate_key_dfs

        # A base row can take precedence over a delta row only by version, and Parquet statistics prune most of them.
        candidates_df = base_df.select(*self.key, *self.version, "_batch")
        if not self.version:
            candidates_df = candidates_df.limit(0)
        elif not has_null and isinstance(min_version, int):
            candidates_df = candidates_df.filter(col(version_col) >= min_version)
        maybe_broadcast = (
            broadcast if key_bytes <= MAX_BROADCAST_BYTES else lambda df: df
        )
        if self.version and len(layers) == 2 and candidates_df.isEmpty():
            # A versioned layer is deduplicated on write, and no base row can supersede its rows.
            updates_df = delta_df
        else:
            candidates_df = join_on(
                candidates_df,
                maybe_broadcast(delta_df.select(*self.key)),
                self.key,
                "left_semi",
                nulls_equal=True,
            )
            updates_df = self._winners(union_all(delta_df, candidates_df)).filter(
                col("_batch") > layers[0].last
            )
        unchanged_df = join_on(
            base_df,
            maybe_broadcast(updates_df.select(*self.key)),
            self.key,
            "left_anti",
            nulls_equal=True,
        )
        return self._visible(union_all(*unique_key_dfs, unchanged_df, updates_df))

    def lookup(
        self, keys_df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Return the rows, prior to batch ``before``, that match ``keys_df`` on ``join_keys``.

        ``join_keys`` must be functionally dependent on the table key. Typically only the requested rows
        are shuffled. Without a ``cell``, this does a full table scan.
        """
        layers = self._live(before)
        stored_df = self._stored(layers)
        if not layers:
            return self._visible(stored_df)
        if self.cell is not None:
            buckets = [
                bucket
                for (bucket,) in keys_df.select(self.cell)
                .distinct()
                .limit(MAX_NAMED_CELLS + 1)
                .collect()
            ]
            stored_df = (
                stored_df.filter(isin_large("_cell", buckets))
                if len(buckets) <= MAX_NAMED_CELLS
                else stored_df
            )
        candidates_df = prefilter_by_keys(stored_df, keys_df, join_keys)
        candidates_df = self._visible(
            self._winners(candidates_df) if len(layers) > 1 else candidates_df
        )
        return join_on(
            candidates_df,
            keys_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            nulls_equal=True,
        )

    def superseded(self) -> list[str]:
        """Return the folders no longer needed by readers or by a replay of the last batch."""
        layers = self._layers()
        required_layers = {
            *self._live(),
            *self._live(
                before=max((layer.last for layer in layers), default=_SEED_BATCH_ID)
            ),
        }
        return [layer.path for layer in layers if layer not in required_layers]

    def _layers(self) -> list[_Layer]:
        layers = []
        for name in list_folders(self.spark, self.path, f"{{{_SNAPSHOT},{_CHANGES}}}_"):
            kind, *batch_ids = name.split("_")
            first_batch_id = _SEED_BATCH_ID if kind == _SNAPSHOT else int(batch_ids[0])
            layers.append(
                _Layer(first_batch_id, int(batch_ids[-1]), f"{self.path}/{name}")
            )
        return layers

    def _live(self, before: int | None = None) -> list[_Layer]:
        """Return the minimal set of layers covering all batches, or those prior to ``before``, oldest first."""
        live_layers: list[_Layer] = []
        for layer in sorted(
            self._layers(), key=lambda layer: (-layer.last, layer.first)
        ):
            if before is None or layer.last < before:
                live_layers.insert(0, layer)
                before = layer.first
        return live_layers

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        metadata_cols = {
            "_batch": lit(batch_id).cast("long"),
            "_cell": lit(self.cell).cast("long"),
        }
        return df.select(*self.schema.fieldNames()).withColumns(metadata_cols)

    def _write(self, df: DataFrame, name: str) -> None:
        self._publish(
            df if self.cell is None else df.sortWithinPartitions("_cell"), name
        )

    def _stored(self, layers: Sequence[_Layer]) -> DataFrame:
        return self._load(
            [layer.path for layer in layers],
            extend_schema(self.schema, _batch=LongType(), _cell=LongType()),
        )

    def _winners(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df, self.key, [*self.version, "_batch"])

    def _visible(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(self.present).select(*self.schema.fieldNames())

    def _without_needless_hiding(self, base_df: DataFrame) -> DataFrame:
        """Drop tombstones from the base layer. Versioned tables keep them, since a lower version may still arrive."""
        return base_df if self.version else base_df.filter(self.present)


def write_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and read the new snapshot back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df, partition_by=partition_by)
    return table.read()
