"""Merge-on-read tables that support frequent small updates without a full rewrite."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linekeeper.operators.latest import latest_by
from linekeeper.operators.sieve import BloomFilter
from linekeeper.sources.logs import (
    append_new,
    empty_dataframe,
    read_log_partitions,
    read_log,
)
from linekeeper.sources.versions import Draft, Store

LAYER = "layer"


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores each update's changed rows as a version, numbered in column ``layer``.

    ``resolve`` selects the current rows from the union of the layers. Compaction is tiered: every
    ``fold_every`` updates are compacted into one layer, every ``fold_every`` of those into one, and
    so on. This keeps read and write amplification low as updates accumulate.

    If ``resolve`` only selects the latest row per key, set ``key`` so that base-layer rows that
    were never updated can bypass it.
    """

    store: Store
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    fold_every: int = 32
    key: Sequence[str] = ()

    def update(self, changes: DataFrame, version_id: int | None = None) -> DataFrame:
        """Add a layer and return its rows. An already published ``version_id`` is a replay."""
        if version_id in self.store.numbers():
            # A stateful stream commits its state only as the rows of a batch are consumed.
            changes.write.format("noop").mode("append").save()
            return self.store.version(version_id).read("rows").drop(LAYER)
        with self.store.new_version(version_id) as version:
            return self.add_layer(version, changes)

    def add_layer(self, version: Draft, changes: DataFrame) -> DataFrame:
        """Like :meth:`update`, but write to a draft that the caller publishes with other tables."""
        rows = changes.withColumn(LAYER, lit(version.number).cast("bigint"))
        published = self.store.numbers()
        if (span := self._span(len(published))) > 1:
            combined = self._stack(published, depth=span - 1).unionByName(rows)
            rows = self.resolve(combined).select(rows.columns)
        return version.write("rows", rows, self.partition_by).drop(LAYER)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows.

        ``key_filter`` limits which keys are resolved. It must keep all or none of a key's rows.
        """
        published = self.store.numbers()
        if not published:
            return empty_dataframe(self.store.spark, self.schema)
        layers = self._stack(published, depth=len(published))
        filtered = key_filter(layers) if key_filter else layers
        if len(published) == 1:
            current = filtered
        elif key_filter or not self.key:
            current = self.resolve(filtered)
        else:
            base_layer = self.store.version(published[0]).read("rows")
            updates = self._stack(published, depth=len(published) - 1)
            current = BloomFilter(updates, self.key).apply(
                base_layer, lambda matched: self.resolve(matched.unionByName(updates))
            )
        return current.select(layers.columns).drop(LAYER)

    def _span(self, position: int) -> int:
        """Return the number of updates covered by the layer at ``position``, including its own."""
        span = 1
        while position and position % (span * self.fold_every) == 0:
            span *= self.fold_every
        return span

    def _stack(self, published: list[int], depth: int) -> DataFrame:
        """Union the layers that cover the last ``depth`` updates."""
        layers, position = [], len(published) - 1
        while position >= len(published) - depth:
            layers.append(self.store.version(published[position]).read("rows"))
            position -= self._span(position)
        return reduce(DataFrame.unionByName, reversed(layers))


@dataclass(frozen=True)
class DailyTable:
    """A streaming output table partitioned by ``day``, where each update touches few partitions.

    Updates are appended to their partitions and become visible once their batch is published. For
    each day and ``key``, the row from the latest batch is current.
    """

    store: Store
    schema: str
    key: Sequence[str]

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. An interrupted batch must be retried with the same rows."""
        rows = changes.withColumn(LAYER, lit(batch_id).cast("bigint"))
        with self.store.new_version(batch_id):
            append_new(rows, self._path, ["day", *self.key, LAYER], day="day")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the current rows for ``days``, or for all days by default."""
        log_args = (
            self.store.spark,
            self._path,
            f"{self.schema}, day date, {LAYER} bigint",
        )
        rows = (
            read_log(*log_args)
            if days is None
            else read_log_partitions(*log_args, "day", days)
        )
        published = rows.filter(col(LAYER) <= max(self.store.numbers(), default=-1))
        return (
            latest_by(published, ["day", *self.key], [LAYER])
            .select(rows.columns)
            .drop(LAYER)
        )

    @property
    def _path(self) -> str:
        return f"{self.store.root}/rows"
