"""Merge-on-read upserts on plain Parquet: append, deduplicate by key on read, compact by month.

Parquet cannot update rows in place, so each upsert appends a folder, at a cost proportional to the
change. Rows are sorted into small pages so lookups can skip most of them using Parquet page
statistics. A table supports one writer at a time; a concurrent writer gets an error.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from heatledger.functions.ranges import compute_covering_ranges, overlap, within
from heatledger.functions.sql_text import alias_expressions, named_columns
from heatledger.functions.times import format_month_partition
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.skew import (
    repartition_by_key,
    repartition_by_range,
    semi_join,
    split_by_bitmap_filter,
)
from heatledger.sources.commits import Commit, Partition, last_commit, publish
from heatledger.sources.files import Folder

# Number of appended folders after which a writer merges them into one (minor compaction).
APPENDS_PER_FOLD = 24

PAGE_ROWS = 1024

_LAYOUT_FILE = "_layout.json"
_ANY_MONTH = "_month=any"
_COLUMNS_ONLY = "_write=0000000000-columns"

# Number of index buckets. Bounds what a lookup collects, even if a device's clock is wrong.
_INDEX_VALUES = 2**16

# Paths written by this process. Cleanup never deletes anything else.
_written_here: set[str] = set()


@dataclass(frozen=True)
class Layout:
    """Schema, key and sort order of a keyed table.

    For rows with the same ``key``, the highest ``version`` wins, with ties going to the latest
    write. ``day`` names a date column determined by the key. Rows are sorted by ``day`` and then
    by ``index``, which maps columns determined by the key to integer expressions over them.
    ``reported_day`` is the date expression that :meth:`KeyedTable.read_day` filters on, and
    defaults to ``day``.
    """

    columns: str
    key: Sequence[str]
    version: Sequence[str] = ()
    day: str | None = None
    index: Mapping[str, str] = field(default_factory=dict)
    reported_day: str | None = None


class KeyedTable:
    """A Parquet table with one row per key, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self.key = list(dict.fromkeys(filter(None, [*layout.key, layout.day])))
        self._columns = [f"`{name}`" for name in self.schema.names]
        self._folder = Folder(spark, self.path)
        self._commits = Folder(spark, f"{self.path}/commits")
        self._own_appends: list[str] = []
        self._last_written: list[str] = []
        self._last_session = spark
        self._folded_away: list[str] = []

        day_expr = layout.day or "CAST(NULL AS DATE)"
        self._month = format_month_partition(day_expr)
        self._reported_day = layout.reported_day or day_expr
        day_index = {layout.day: f"unix_date({layout.day})"} if layout.day else {}
        self._index = {
            name: _index_bucket(expr)
            for name, expr in {**day_index, **layout.index}.items()
        }
        self._index_columns = {
            f"_at_{name}": expr for name, expr in self._index.items()
        }

        layout_json = json.dumps(asdict(layout))
        if not self._folder.has(_LAYOUT_FILE):
            if self._folder.has() and set(self._folder.names()) - {"commits"}:
                raise ValueError(f"{path} is not empty and holds no keyed table")
            self._commits.create()
            self._folder.publish_text(_LAYOUT_FILE, layout_json)
        if (stored_json := self._folder.read_text(_LAYOUT_FILE)) != layout_json:
            raise ValueError(f"{path} holds a table of another layout: {stored_json}")

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> KeyedTable:
        """Open an existing table, validating it against ``layout`` if one is given."""
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            raise FileNotFoundError(f"no keyed table at {path}")
        return cls(
            spark, path, layout or Layout(**json.loads(folder.read_text(_LAYOUT_FILE)))
        )

    @property
    def commit(self) -> Commit:
        """The table's latest commit."""
        return last_commit(self._commits)

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self.commit.number

    def read(self) -> DataFrame:
        """Return the current rows. In compacted partitions, only changed keys are shuffled."""
        commit = self.commit
        if not (commit.partitions and commit.appends):
            rows = self._scan(commit.folders)
            return self._visible(
                self._merged(rows) if _may_have_multiple_versions(commit) else rows
            )
        compacted = self._scan([partition.folder for partition in commit.partitions])
        appended = self._scan(commit.appends)
        changed, unchanged = split_by_bitmap_filter(
            compacted, appended.select(*self.layout.key)
        )
        return self._visible(unchanged.union(self._merged(changed.union(appended))))

    def lookup(self, group_keys: DataFrame, *, with_deleted: bool = False) -> DataFrame:
        """Return the current rows that match a row of ``group_keys`` on all of its columns.

        Those columns must be determined by the key. Only pages with matching index values are read.
        """
        commit = self.commit
        rows = self._scan([])
        if commit.folders:
            rows = semi_join(self._near(group_keys, commit), group_keys)
        return self._current(rows, commit, with_deleted)

    def lookup_where(self, condition: str) -> DataFrame:
        """Return the current rows that match a condition on columns determined by the key."""
        commit = self.commit
        return self._current(self._scan(commit.folders).filter(condition), commit)

    def read_day(self, day: date) -> DataFrame:
        """Return the current rows reported on ``day``, pruning partitions that have none."""
        commit = self.commit
        day_filter = f"{self._reported_day} = DATE '{day.isoformat()}'"
        day_ranges = compute_covering_ranges(
            [(day - date(1970, 1, 1)).days % _INDEX_VALUES]
        )
        partition_folders = [
            p.folder for p in commit.partitions if overlap(p.days, day_ranges)
        ]
        rows = (
            self._scan([*partition_folders, *commit.appends])
            .filter(within("_reported", day_ranges))
            .filter(day_filter)
        )
        if _may_have_multiple_versions(commit):
            # A newer version of a matching row may be reported on a different day.
            keys = rows.select(*self.key)
            rows = split_by_bitmap_filter(self._near(keys, commit), keys)[0]
        return self._current(rows, commit).filter(day_filter)

    def last_written(self) -> DataFrame:
        """Read back the rows of this instance's last upsert, using the session that wrote them."""
        return self._visible(self._scan(self._last_written, self._last_session))

    def months_with(self, rows: DataFrame) -> set[str]:
        """Return the month partitions that ``rows`` belong to."""
        return set(rows.selectExpr(f"collect_set({self._month})").first()[0])

    def upsert(
        self, rows: DataFrame, *, unique: bool = False, delete: DataFrame | None = None
    ) -> None:
        """Insert or replace rows by key.

        Set ``unique`` if the keys are already unique, to skip the deduplication shuffle. Keys in
        ``delete`` are deleted in the same commit and must not also appear in ``rows``.
        """
        rows = self._fitted(rows)
        if not unique:
            rows = last_write_wins(rows, self.key, self.layout.version)
        self._append(self._changes(rows, delete))

    def upsert_groups(
        self, rows: DataFrame, group_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert rows, then return the affected group keys and all current rows in those groups."""
        was_new = self.is_new
        self.upsert(rows)
        upserted = self.last_written()
        group_keys = upserted.select(*group_by).distinct()
        return group_keys, upserted if was_new else self.lookup(group_keys)

    def replace(self, old: DataFrame, new: DataFrame) -> None:
        """Replace the current rows ``old`` with ``new``, writing only the differences."""
        if self.is_new:
            self.upsert(new, unique=True)
            return
        row_struct = f"struct({', '.join(self._columns)})"
        before = old.selectExpr(*self.key, f"{row_struct} AS _before")
        after = self._fitted(new).selectExpr(*self.key, f"{row_struct} AS _after")
        changes = (
            before.join(after, self.key, "full")
            .filter("NOT _before <=> _after")
            .selectExpr(
                "coalesce(_after, _before) AS _row", "_after IS NULL AS _deleted"
            )
        )
        self._append(changes.select("_row.*", "_deleted"))

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given groups with ``rows``."""
        self.replace(self.lookup(group_keys), rows)

    def load(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys. A new table is bulk loaded into month partitions."""
        commit = self.commit
        if commit.number:
            self.upsert(rows, unique=True)
        else:
            self._write_months(
                self._by_month(self._changes(self._fitted(rows))), commit
            )

    def replace_months(
        self,
        base_commit: Commit,
        months: Collection[str] = (),
        change: Callable[[DataFrame], DataFrame] | None = None,
        **notes: int,
    ) -> None:
        """Rewrite ``months`` and any months with appended rows, applying ``change`` if given.

        ``change`` receives the latest row per key, with its ``_deleted`` flag. Versioned tables keep
        tombstones so that older versions cannot reappear. The commit fails if the table has been
        written to since ``base_commit``; otherwise it also records ``notes`` as metadata.
        """
        months = {*months, *self.months_with(self._scan(base_commit.appends))}
        affected_partitions = [
            partition
            for partition in base_commit.partitions
            if partition.month in months
        ]
        source_commit = replace(base_commit, partitions=affected_partitions)
        rows = self._scan(source_commit.folders).select(
            *self._columns, "_deleted", "_write"
        )
        sort_columns = []
        if change is None:
            # Use a single shuffle and sort for both deduplication and file layout.
            rows = repartition_by_range(
                rows, sorted(self.key, key=lambda name: name != self.layout.day)
            )
            rows = self._placed(rows)
            sort_columns = ["_month", *self._index_columns]
        rows = (
            self._latest(rows, sort_columns)
            if _may_have_multiple_versions(source_commit)
            else rows
        )
        rows = rows.drop("_write")
        if change is not None:
            rows = self._by_month(change(rows))
        unchanged_partitions = [
            partition
            for partition in base_commit.partitions
            if partition.month not in months
        ]
        pending_commit = Commit(
            base_commit.number, unchanged_partitions, (), {**base_commit.notes, **notes}
        )
        self._write_months(
            rows if self.layout.version else rows.filter("NOT _deleted"), pending_commit
        )

    def compact(self) -> None:
        """Compact all appended rows into their month partitions so that reads need no shuffle."""
        if (commit := self.commit).appends:
            self.replace_months(commit)

    def superseded(self) -> list[str]:
        """List obsolete paths, which can be deleted once readers of older snapshots finish."""
        commit = self.commit
        old_commit_files = (
            name for name in self._commits.names() if name < f"{commit.number:010}"
        )
        obsolete_paths = [f"commits/{name}" for name in old_commit_files]
        active_folders = set(commit.folders)
        uncommitted_prefix = f"_write={commit.number + 1:010}"
        for write_folder in self._folder.names("data") if commit.number else ():
            if (
                _COLUMNS_ONLY < write_folder < uncommitted_prefix
                and f"{write_folder}/{_ANY_MONTH}" not in active_folders
            ):
                folders = [
                    f"{write_folder}/{name}"
                    for name in self._month_folders(write_folder)
                ]
                stale = [folder for folder in folders if folder not in active_folders]
                obsolete_paths += [
                    f"data/{name}"
                    for name in ([write_folder] if stale == folders else stale)
                ]
        return sorted(f"{self.path}/{name}" for name in obsolete_paths)

    def remove_superseded(self) -> None:
        """Delete the obsolete paths that were written by this process."""
        self._remove(self.superseded())

    def declare_columns(self) -> None:
        """Write an empty Parquet file so that SQL queries can always infer the schema."""
        folder = f"data/{_COLUMNS_ONLY}/{_ANY_MONTH}"
        if not self._folder.has(f"{folder}/_SUCCESS"):
            self._scan([]).drop("_write").write.mode("append").parquet(
                f"{self.path}/{folder}"
            )

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema. Missing columns raise instead of becoming null."""
        return rows.selectExpr(*self._columns).to(self.schema)

    def _changes(self, rows: DataFrame, delete: DataFrame | None = None) -> DataFrame:
        upserts = rows.selectExpr("*", "false AS _deleted")
        if delete is None:
            return upserts
        required_columns = dict.fromkeys(
            [*self.key, *self.layout.version, *self._index]
        )
        tombstones = delete.selectExpr(*required_columns, "true AS _deleted")
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    def _scan(
        self, folders: Sequence[str], session: SparkSession | None = None
    ) -> DataFrame:
        """Read the given folders. Downstream operations use the configuration of ``session``."""
        spark = session or self.spark
        index_ddl = "".join(f"_at_{name} int, " for name in self._index)
        schema_ddl = f"{self.layout.columns}, _deleted boolean, {index_ddl}_reported int, _write string"
        if not folders:
            return spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema_ddl}>>)) LIMIT 0"
            )
        reader = spark.read.schema(schema_ddl).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{name}" for name in folders)).drop(
            "_month"
        )

    def _near(self, group_keys: DataFrame, commit: Commit) -> DataFrame:
        """Scan all candidate row versions, pruning by the months and index values of the groups."""
        index_exprs = {
            name: expr
            for name, expr in self._index.items()
            if name in group_keys.columns
        }
        session = group_keys.sparkSession
        if not index_exprs:
            return self._scan(commit.folders, session)
        prune_by_month = self.layout.day in index_exprs
        agg_exprs = (
            f"collect_set({expr})"
            for expr in [*index_exprs.values(), *[self._month] * prune_by_month]
        )
        value_sets = group_keys.selectExpr(*agg_exprs).first()
        partition_folders = [
            p.folder
            for p in commit.partitions
            if not prune_by_month or p.month in value_sets[-1]
        ]
        conditions = (
            within(f"_at_{name}", compute_covering_ranges(values))
            for name, values in zip(index_exprs, value_sets)
        )
        return self._scan([*partition_folders, *commit.appends], session).filter(
            " AND ".join(conditions)
        )

    def _latest(self, rows: DataFrame, place: Sequence[str] = ()) -> DataFrame:
        """Keep the latest row per key, sorting first by ``place`` (columns the key determines)."""
        return last_write_wins(
            rows, [*place, *self.key], [*self.layout.version, "_write"]
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Deduplicate across whole folders. Keys are unique per folder, so there is no key skew."""
        return self._latest(repartition_by_key(rows, self.key))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _deleted").selectExpr(*self._columns)

    def _current(
        self, rows: DataFrame, commit: Commit, with_deleted: bool = False
    ) -> DataFrame:
        latest = self._latest(rows) if _may_have_multiple_versions(commit) else rows
        return (
            latest.selectExpr(*self._columns) if with_deleted else self._visible(latest)
        )

    def _append(self, changes: DataFrame) -> None:
        if len(self._own_appends) >= APPENDS_PER_FOLD:
            self._fold()
        self._last_written = [self._write_folder(changes, self.commit)]
        self._last_session = changes.sparkSession
        self._own_appends += self._last_written

    def _fold(self) -> None:
        """Merge this writer's recent appends and delete the paths its previous merge superseded."""
        self._remove(self._folded_away)
        commit, own_appends, self._own_appends = self.commit, self._own_appends, []
        if commit.appends[-len(own_appends) :] == own_appends:
            rows = self._merged(self._scan(own_appends)).selectExpr(
                *self._columns, "_deleted"
            )
            self._write_folder(
                rows, replace(commit, appends=commit.appends[: -len(own_appends)])
            )
        self._folded_away = self.superseded()

    def _remove(self, paths: Sequence[str]) -> None:
        for path in _written_here.intersection(paths):
            self._folder.remove(path.removeprefix(f"{self.path}/"))
            _written_here.discard(path)

    def _write_folder(self, rows: DataFrame, base_commit: Commit) -> str:
        folder = f"{self._write(self._indexed(rows), base_commit, by_month=False)}/{_ANY_MONTH}"
        self._publish(replace(base_commit, appends=[*base_commit.appends, folder]))
        return folder

    def _by_month(self, rows: DataFrame) -> DataFrame:
        """Rebalance by month, so a small month uses one task and a large one is split across many."""
        with_month = rows.selectExpr("*", f"{self._month} AS _month")
        return self._placed(with_month.hint("rebalance", "_month").drop("_month"))

    def _write_months(self, rows: DataFrame, base_commit: Commit) -> None:
        """Write and commit indexed rows by month, collecting reported days during the write."""
        observation = Observation()
        days_by_month = defaultdict(list)
        rows = rows.observe(
            observation, *named_columns(days="collect_set(struct(_month, _reported))")
        )
        write_folder = self._write(rows, base_commit, by_month=True)
        for month, day in observation.get["days"]:
            days_by_month[month].append(day)
        new_partitions = [
            Partition(
                m,
                f"{write_folder}/_month={m}",
                compute_covering_ranges(days_by_month[m]),
            )
            for m in days_by_month
        ]
        folders = [
            f"{write_folder}/{name}" for name in self._month_folders(write_folder)
        ]
        _written_here.update(f"{self.path}/data/{folder}" for folder in folders)
        self._publish(
            replace(base_commit, partitions=[*base_commit.partitions, *new_partitions])
        )

    def _indexed(self, rows: DataFrame) -> DataFrame:
        """Add the index columns whose Parquet statistics enable page skipping."""
        reported_bucket = _index_bucket(f"unix_date({self._reported_day})")
        return rows.selectExpr(
            "*",
            *alias_expressions(self._index_columns),
            f"{reported_bucket} AS _reported",
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the index columns and the ``_month`` partition column."""
        return self._indexed(rows).selectExpr("*", f"{self._month} AS _month")

    def _write(self, indexed: DataFrame, base_commit: Commit, by_month: bool) -> str:
        write_folder = f"_write={base_commit.number + 1:010}-{uuid4().hex[:8]}"
        path = f"{self.path}/data/{write_folder}"
        _written_here.add(path)
        partition_columns = ["_month"] * by_month
        writer = indexed.sortWithinPartitions(
            *partition_columns, *self._index_columns, *self.layout.key
        ).write
        writer.partitionBy(*partition_columns).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.parquet(path if by_month else f"{path}/{_ANY_MONTH}", compression="zstd")
        return write_folder

    def _month_folders(self, write_folder: str) -> list[str]:
        return [
            name
            for name in self._folder.names(f"data/{write_folder}")
            if name.startswith("_month=")
        ]

    def _publish(self, commit: Commit) -> None:
        filename = publish(replace(commit, number=commit.number + 1), self._commits)
        _written_here.add(f"{self.path}/commits/{filename}")


def _index_bucket(number: str) -> str:
    return f"int(pmod(ifnull({number}, -1), {_INDEX_VALUES}))"


def _may_have_multiple_versions(commit: Commit) -> bool:
    """Return whether a key can appear in more than one folder."""
    return bool(commit.partitions) + len(commit.appends) > 1
