"""A Parquet table with exactly-once loads, backed by a commit log.

A load writes into a new folder under ``data``. It then publishes the next numbered file under
``commits``, which lists the table's active folders and the loads that they contain. Until that file
exists the load has had no effect, and once it exists the load is never applied again. So a job
may stop at any moment and be safely rerun.

Small aggregate tables use copy-on-write: the partitions that a load affects are rewritten. Tables
that grow with their input use merge-on-read instead: the load appends a layer of new rows and of
tombstones for the rows that they replace, and readers filter out the tombstoned rows.

A table supports one writer at a time, and the small commit files must not be deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from footfall.runtime.filesystem import exists, list_names, publish_text, read_text

# Tiered compaction: this many layers of a partition are merged into one layer of the next tier.
# This keeps the layer count low, and a row is rewritten only once for each eightfold growth.
LAYERS_PER_MERGE = 8

_ROWS, _MARKERS = "rows", "markers"


class _Folder(NamedTuple):
    """The fields parsed from ``data/<commit>_<tier>_<attempt>/period=<partition>/kind=<kind>``."""

    commit: int
    tier: int
    partition: str
    kind: str

    @classmethod
    def of(cls, path: str) -> "_Folder":
        _, layer, period, kind = path.split("/")
        commit, tier, _ = layer.split("_")
        return cls(
            int(commit),
            int(tier),
            period.removeprefix("period="),
            kind.removeprefix("kind="),
        )


@dataclass(frozen=True)
class Commit:
    """The snapshot at version ``number``. Load IDs are stored as ranges, so a stream needs one entry."""

    number: int = 0
    folders: Sequence[str] = ()
    load_runs: Sequence[Sequence[int]] = ()

    def holds(self, load_id: int) -> bool:
        return any(first <= load_id <= last for first, last in self.load_runs)

    def after(self, load_id: int, folders: Sequence[str]) -> "Commit":
        ranges = list(self.load_runs)
        first = ranges.pop()[0] if ranges and ranges[-1][1] == load_id - 1 else load_id
        return Commit(self.number + 1, folders, [*ranges, (first, load_id)])


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table in ``folder``. ``partition`` computes a row's period, using digits, ``-`` and ``_``.

    ``key`` lists the primary key columns, which :meth:`amend` needs in order to replace rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    partition: Column
    key: Sequence[str] = ()

    def latest_commit(self) -> Commit:
        """Find the latest commit by binary search, since listing commits would slow down with every batch."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest_version == 0:
            return Commit()
        return Commit(
            **json.loads(read_text(self.spark, self._commit_path(latest_version)))
        )

    def holds(self, load_id: int) -> bool:
        return self.latest_commit().holds(load_id)

    def partitions(self) -> set[str]:
        """Return the partitions that contain rows."""
        return {_Folder.of(path).partition for path in self.latest_commit().folders}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partitions of ``rows``. They are time periods, so their number is bounded."""
        return {
            row[0] for row in rows.select(self._partition_name()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot of the table, optionally pruned to ``partitions``."""
        folders = self.latest_commit().folders
        selected = [
            path
            for path in folders
            if partitions is None or _Folder.of(path).partition in partitions
        ]
        return self._unmarked_rows(selected).drop("_commit")

    def rewrite(
        self,
        load_id: int,
        partitions: Collection[str],
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply a load by overwriting ``partitions`` with the result of ``update`` on their rows.

        Output rows that belong to other partitions are appended there. This is a no-op if the load
        is already committed.
        """
        previous = self.latest_commit()
        if previous.holds(load_id):
            return
        unchanged_folders = [
            path
            for path in previous.folders
            if _Folder.of(path).partition not in partitions
        ]
        rows = update(self.read(partitions)).withColumn(
            "_commit", _next_version_number(previous)
        )
        self._publish(
            previous.after(
                load_id, unchanged_folders + self._write_layer(previous, 0, rows)
            )
        )

    def amend(
        self, load_id: int, added: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Apply a load by writing only its changes: the ``added`` rows, and tombstones for ``replaced``.

        This is a no-op if the load is already committed.
        """
        if replaced is not None and not self.key:
            raise ValueError("rows can be replaced only in a table with a key")
        previous = self.latest_commit()
        if previous.holds(load_id):
            return
        changes = (
            df.withColumn("_commit", _next_version_number(previous))
            for df in (added, replaced)
            if df is not None
        )
        commit = previous.after(
            load_id, [*previous.folders, *self._write_layer(previous, 0, *changes)]
        )
        while commit:
            self._publish(commit)
            commit = self._merge_layers(commit)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later loads or orphaned by failed ones, for a retention job.

        The table deletes nothing itself, since a reader may still be using an earlier snapshot.
        """
        latest = self.latest_commit()
        active_folders = set(latest.folders)
        return [
            f"{self.folder}/{folder}"
            for attempt in list_names(self.spark, f"{self.folder}/data")
            if int(attempt.partition("_")[0]) <= latest.number
            for folder in self._folders_in(f"data/{attempt}")
            if folder not in active_folders
        ]

    def _partition_name(self) -> Column:
        return coalesce(self.partition.cast("string"), lit("none"))

    def _commit_path(self, number: int) -> str:
        return f"{self.folder}/commits/{number}.json"

    def _folders_in(self, attempt_dir: str) -> list[str]:
        return [
            f"{attempt_dir}/{period}/{kind}"
            for period in list_names(self.spark, f"{self.folder}/{attempt_dir}")
            if period.startswith("period=")
            for kind in list_names(self.spark, f"{self.folder}/{attempt_dir}/{period}")
        ]

    def _publish(self, commit: Commit) -> None:
        publish_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )

    def _scan(self, folders: Sequence[str], kind: str) -> DataFrame:
        """Read the rows or tombstones in ``folders``, each with the ``_commit`` that first wrote it."""
        table_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = StructType(list(table_schema)).add("_commit", "long")
        paths = [
            f"{self.folder}/{path}" for path in folders if _Folder.of(path).kind == kind
        ]
        if not paths:
            # The limit tells the optimiser that the table is empty, so that it schedules no tasks for it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _unmarked_rows(self, folders: Sequence[str]) -> DataFrame:
        rows = self._scan(folders, _ROWS)
        if all(_Folder.of(path).kind == _ROWS for path in folders):
            return rows
        tombstones = self._scan(folders, _MARKERS)
        key_conditions = [rows[name].eqNullSafe(tombstones[name]) for name in self.key]
        return rows.join(
            tombstones,
            [*key_conditions, rows["_commit"] < tombstones["_commit"]],
            "left_anti",
        )

    def _write_layer(
        self,
        previous: Commit,
        tier: int,
        rows: DataFrame,
        tombstones: DataFrame | None = None,
    ) -> list[str]:
        layer = rows.withColumn("kind", lit(_ROWS))
        if tombstones is not None:
            layer = layer.unionByName(tombstones.withColumn("kind", lit(_MARKERS)))
        attempt_dir = f"data/{previous.number + 1}_{tier}_{uuid.uuid4().hex}"
        # Rebalancing coalesces a small period into one file and splits a large one across many tasks.
        rebalanced = layer.withColumn("period", self._partition_name()).hint(
            "rebalance", "period"
        )
        rebalanced.write.partitionBy("period", "kind").parquet(
            f"{self.folder}/{attempt_dir}"
        )
        return self._folders_in(attempt_dir)

    def _merge_layers(self, previous: Commit) -> Commit | None:
        """Compact the lowest full tier in every partition where it is full. The table's rows are unchanged."""
        folder_info = {path: _Folder.of(path) for path in previous.folders}
        layers = defaultdict(set)
        for folder in folder_info.values():
            layers[folder.tier, folder.partition].add(folder.commit)
        full_groups = {
            group
            for group, commits in layers.items()
            if len(commits) >= LAYERS_PER_MERGE
        }
        if not full_groups:
            return None
        tier = min(full_groups)[0]
        to_compact = [
            path
            for path, info in folder_info.items()
            if info.tier == tier and (tier, info.partition) in full_groups
        ]
        # Retain tombstones only where the partition has layers in other tiers that they may apply to.
        multi_tier_partitions = {
            partition for other_tier, partition in layers if other_tier != tier
        }
        tombstones = self._scan(
            [
                path
                for path in to_compact
                if folder_info[path].partition in multi_tier_partitions
            ],
            _MARKERS,
        )
        new_folders = self._write_layer(
            previous, tier + 1, self._unmarked_rows(to_compact), tombstones
        )
        return replace(
            previous,
            number=previous.number + 1,
            folders=sorted(folder_info.keys() - to_compact) + new_folders,
        )


def _next_version_number(previous: Commit) -> Column:
    return lit(previous.number + 1).cast("bigint")
