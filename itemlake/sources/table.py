"""A partitioned Parquet table with atomic writes.

Spark's append mode leaves partial output if a job fails during its commit. Each write therefore goes to its own
partition, and readers filter on the writes recorded in the latest commit::

    items/snapshot=0/upsert=false/write=1/bucket=0/part-....parquet
    items/snapshot=0/upsert=false/write=2/bucket=0/part-....parquet
    items/_commits/0000000002.json

Spark handles file discovery, partition pruning and row group skipping. Files are never modified or deleted.
"""

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemlake.functions.numbers import floor_div
from itemlake.operators.keys import filter_new_keys
from itemlake.schemas import FLAG, LONG, schema
from itemlake.sources.commit import Commit, CommitMarker
from itemlake.sources.files import SharedPath

# Lookups broadcast their bucket ids modulo this value, which caps the number of broadcast rows.
PRUNING_SLOTS = 2**16


@dataclass(frozen=True)
class Table:
    """A single-writer, multi-reader table. It reads as empty until the first write.

    Files are sorted by ``key``. If ``bucket_size`` is set, rows are also range-partitioned into buckets of that width.
    The bucketing value is the first key column, or the integer derived from it by the SQL expression ``place``. A write
    with a :class:`CommitMarker` is skipped if the table has already reached that marker's position.
    """

    spark: SparkSession
    path: str
    columns: StructType
    key: Sequence[str] = ()
    bucket_size: int | None = None
    place: str | None = None
    partition_by: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the schema and layout from its latest commit."""
        layout = cls(spark, path, StructType()).commit().layout
        if not layout:
            raise FileNotFoundError(f"no table at {path}")
        return cls(
            spark, path, **layout | {"columns": StructType.fromJson(layout["columns"])}
        )

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def commit(self) -> Commit:
        return Commit.latest(self.spark, f"{self.path}/_commits")

    def position(self, source: str) -> int | None:
        return self.commit().positions.get(source)

    def read(self) -> DataFrame:
        return self._current().to(self.columns)

    def read_versioned(self, after: int = 0, with_bucket: bool = False) -> DataFrame:
        """Read current rows newer than version ``after``, with the version that wrote each row as ``version``."""
        df = self._current(after=after).withColumnRenamed("_version", "version")
        return df.select(*self.columns.names, "version", *["bucket"] * with_bucket)

    def read_range(self, low: int | None = None, high: int | None = None) -> DataFrame:
        """Read rows of a bucketed table whose bucketing value is in ``[low, high]``. Both bounds are optional."""
        return self._current(lambda df: df.filter(self.between(low, high))).to(
            self.columns
        )

    def between(self, low: int | None, high: int | None) -> Column:
        """Build the predicate for :meth:`read_range`, including a ``bucket`` filter that Spark cannot infer."""
        low = -(2**63) if low is None else low
        high = 2**63 - 1 if high is None else high
        bucket_filter = F.col("bucket").between(
            low // self.bucket_size, high // self.bucket_size
        )
        return bucket_filter & self._place().between(low, high)

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows within the per-bucket min/max range of ``lookup_df``. The result may include extra rows.

        The join enables dynamic partition pruning, so files in other buckets are not opened.
        """
        if not self.bucket_size:
            return self.read()
        range_col = self._place()
        num_slots = F.lit(PRUNING_SLOTS)
        bounds = lookup_df.groupBy(F.pmod(self._bucket(), num_slots).alias("_slot"))
        # Dynamic partition pruning requires a filter on this side of the join.
        bounds = bounds.agg(
            F.min(range_col).alias("_low"), F.max(range_col).alias("_high")
        ).filter("_low <= _high")
        in_range = (F.pmod("bucket", num_slots) == F.col("_slot")) & range_col.between(
            F.col("_low"), F.col("_high")
        )
        return self._current(
            lambda df: df.join(F.broadcast(bounds), in_range, "left_semi")
        ).to(self.columns)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows whose key appears in ``lookup_df``."""
        keys_df = lookup_df.select(*self.key).distinct()
        return (
            self.read_near(lookup_df)
            .join(keys_df, list(self.key), "left_semi")
            .to(self.columns)
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return filter_new_keys(df, self.read_near(df), self.key)

    def append(
        self,
        df: DataFrame,
        marker: CommitMarker | None = None,
        note: CommitMarker | None = None,
    ) -> DataFrame:
        """Append ``df``, whose keys must be new, and return the appended rows as read from the table.

        A replayed write returns the rows last written by its source, so downstream steps can be replayed too.
        ``note`` is an extra marker saved in the same commit as the rows; it never causes the write to be skipped.
        """
        commit = self.commit()
        if commit.has_applied(marker):
            version = commit.versions.get(marker.source, 0)
        else:
            version = (
                commit := self._publish(self._write(commit, df).with_mark(note), marker)
            ).version
        return (
            self._scan(commit, after=version - 1)
            .filter(F.col("_version") == version)
            .to(self.columns)
        )

    def insert_absent(
        self, df: DataFrame, marker: CommitMarker | None = None
    ) -> DataFrame:
        """Append the rows of ``df`` whose key is not yet in the table. ``df`` must have one row per key."""
        return self.append(self.absent(df), marker)

    def upsert(self, df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Upsert ``df`` (one row per key) by appending new row versions. Reads drop older ones with an anti-join."""
        if not (commit := self.commit()).has_applied(marker):
            pending_commit = self._write(commit, df, is_upsert=True)
            self._publish(
                dataclasses.replace(
                    pending_commit, last_rewrite=pending_commit.version
                ),
                marker,
            )

    def replace(self, df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Atomically overwrite the table with ``df``. Readers see the old rows until the write commits."""
        if not (commit := self.commit()).has_applied(marker):
            pending_commit = self._write(commit, df, is_snapshot=True)
            self._publish(
                dataclasses.replace(
                    pending_commit, last_rewrite=pending_commit.version
                ),
                marker,
            )

    def rewrite(self) -> list[str]:
        """Compact current rows into a new snapshot and return the old snapshot paths, which the caller may delete."""
        pending_commit = self._write(
            self.commit(), self._current(), is_snapshot=True, version=F.col("_version")
        )
        current_suffix = f"/snapshot={self._publish(pending_commit, None).snapshot}"
        snapshot_paths = SharedPath(self.spark, f"{self.path}/snapshot=*").matches()
        return [path for path in snapshot_paths if not path.endswith(current_suffix)]

    def save_positions(self, positions: dict[str, int | None]) -> None:
        """Commit source positions without writing rows. A value of None removes that source's position."""
        commit = self.commit()
        merged = {
            source: pos
            for source, pos in (commit.positions | positions).items()
            if pos is not None
        }
        self._publish(dataclasses.replace(commit, positions=merged), None)

    def _place(self) -> Column:
        return F.expr(self.place or self.key[0])

    def _bucket(self) -> Column:
        return F.zeroifnull(floor_div(self._place(), self.bucket_size))

    def _folder(self, *values: int | bool) -> str:
        """Return the partition directory for a prefix of the ``(snapshot, upsert, write)`` values."""
        partitions = (
            f"{name}={value}".lower()
            for name, value in zip(("snapshot", "upsert", "write"), values)
        )
        return "/".join([self.path, *partitions])

    def _current(
        self,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        after: int = 0,
    ) -> DataFrame:
        commit = self.commit()
        df = filter_fn(self._scan(commit, after))
        if commit.last_rewrite <= max(commit.snapshot, after + 1):
            return df
        latest_df = (
            filter_fn(self._scan(commit, after, only_upserts=True))
            .groupBy(*self.key)
            .agg(F.max("_version"))
        )
        latest_df = latest_df.toDF(*(f"_{name}" for name in self.key), "_latest")
        key_conditions = [F.col(name) == F.col(f"_{name}") for name in self.key]
        return df.join(
            latest_df,
            [*key_conditions, F.col("_version") < F.col("_latest")],
            "left_anti",
        )

    def _scan(
        self, commit: Commit, after: int = 0, only_upserts: bool = False
    ) -> DataFrame:
        read_schema = schema(
            self.columns, _version=LONG, upsert=FLAG, write=LONG, bucket=LONG
        )
        if max(after, 0) >= commit.version:
            return (
                self.spark.range(0)
                .selectExpr(*(f"NULL AS `{name}`" for name in read_schema.names))
                .to(read_schema)
                .limit(0)
            )
        path = self._folder(commit.snapshot, *[True] * only_upserts)
        if after and after == commit.version - 1:
            path = self._folder(
                commit.snapshot,
                commit.snapshot < commit.last_rewrite == after + 1,
                after + 1,
            )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self._folder(commit.snapshot))
            .parquet(path)
        )
        is_committed = F.col("write").between(after + 1, commit.version) & ~F.col(
            "write"
        ).isin(commit.failed)
        return df.filter(
            is_committed & (F.col("_version") > after) if after else is_committed
        )

    def _write(
        self,
        base_commit: Commit,
        df: DataFrame,
        is_upsert: bool = False,
        is_snapshot: bool = False,
        version: Column | None = None,
    ) -> Commit:
        """Write to the next partition not used by a failed write, and return the pending commit."""
        if missing_cols := set(self.columns.names) - set(df.columns):
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_cols)}"
            )
        write_id = base_commit.version + 1
        while self._is_begun(base_commit, write_id):
            write_id += 1
        snapshot = write_id if is_snapshot else base_commit.snapshot
        df = df.withColumn("_version", F.lit(write_id) if version is None else version)
        df = df.to(schema(self.columns, _version=LONG))
        partition_cols = list(self.partition_by)
        if self.bucket_size:
            df = df.withColumn("bucket", self._bucket())
            partition_cols = ["bucket", *partition_cols]
        if self.key:
            df = df.hint("rebalance", "bucket") if self.bucket_size else df
            df = df.sortWithinPartitions(*partition_cols, *self.key)
        df.write.partitionBy(*partition_cols).parquet(
            self._folder(snapshot, is_upsert, write_id)
        )
        failed_writes = (
            []
            if is_snapshot
            else [*base_commit.failed, *range(base_commit.version + 1, write_id)]
        )
        return dataclasses.replace(
            base_commit, version=write_id, snapshot=snapshot, failed=failed_writes
        )

    def _is_begun(self, base_commit: Commit, write_id: int) -> bool:
        paths = [
            self._folder(write_id),
            *(
                self._folder(base_commit.snapshot, is_upsert, write_id)
                for is_upsert in (False, True)
            ),
        ]
        return any(SharedPath(self.spark, path).exists() for path in paths)

    def _publish(self, commit: Commit, marker: CommitMarker | None) -> Commit:
        """Save the commit, making its write visible to readers. Fails if a concurrent writer committed first."""
        layout = {
            name: getattr(self, name)
            for name in ("key", "bucket_size", "place", "partition_by")
        }
        layout["columns"] = self.columns.jsonValue()
        commit = dataclasses.replace(
            commit.with_mark(marker), number=commit.number + 1, layout=layout
        )
        commit.save(self.spark, f"{self.path}/_commits")
        return commit
