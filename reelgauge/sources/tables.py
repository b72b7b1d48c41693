"""Parquet tables partitioned by load, so that each write is atomic.

Overwriting a Parquet directory deletes the old table before the new one exists, and appending to
one is not idempotent. Each load is therefore an ordinary Spark write to its own directory, and is
committed once Spark writes the ``_SUCCESS`` marker. Nothing is renamed or deleted, so this is also
safe on object stores. A table supports only one writer at a time.

A plain Parquet read of a table's location fails by design, as it could not distinguish live rows from
superseded ones. Use ``read_table``, or a catalog view created by ``Table.publish``.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgauge import schemas
from reelgauge.errors import InvalidInputError
from reelgauge.operators import joins
from reelgauge.sources.filesystem import (
    escape_glob,
    list_committed_subfolders,
    has_glob_match,
    qualify_path,
    total_bytes,
    write_text,
)
from reelgauge.sources.inputs import (
    enforce_schema,
    require_columns,
    create_small_dataframe,
)

# Above this many live loads, the recent small ones are compacted into one.
MAX_LIVE_LOADS = 12

_LOAD_ID = r"[A-Za-z0-9_-]+"
_FOLDER = re.compile(
    rf"load=(\d+)/write=(\d+)\.(replace|append|merge)\.({_LOAD_ID})\.[0-9a-f]+"
)

# In a merge load, ``_change`` holds each row's change type: an ``upsert`` supersedes earlier rows with
# the same key, a ``delete`` is a tombstone for them, and an ``insert`` leaves them in place.
_BOOKKEEPING = schemas.schema(
    _change=schemas.STRING, load=schemas.LONG, write=schemas.STRING
)

# This non-Parquet marker file is what makes a plain Parquet read fail.
_NOTICE = "NOT-PLAIN-PARQUET.txt"
_NOTICE_TEXT = "Read this table by its name in the catalog, or with reelgauge.sources.tables.read_table.\n"

# Maps column names in raw platform exports to their canonical names.
_EXPORT_NAMES = {"user": "user_name", "createTimeISO": "create_time_iso"}


class Load(NamedTuple):
    """A committed write to a table. It covers loads ``since`` through ``number``, usually just itself."""

    number: int
    since: int
    kind: str
    load_id: str
    folder: str


class Table:
    """A table at ``path``. Existing plain Parquet data at that path is migrated on the first write.

    ``schema`` is enforced on every write; if omitted, it is inferred from the first write.
    ``not_null`` columns are validated before each write, and ``key`` is the merge key. Compacted loads
    are sorted by ``sort_by`` (default: the key), so that filters on those columns skip most files.
    Appends and merges are idempotent per ``load_id``, which makes restarts safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        key: Sequence[str] = (),
        not_null: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.not_null = list(not_null)
        self.sort_by = list(sort_by or key)
        self._root = f"{self.path}/_loads"
        self._loads: list[Load] = []

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first, ignoring partial writes.

        Committed loads are immutable, so only those after the last cached one are listed from storage.
        """
        while new_loads := self._find_loads(
            f"load={self._loads[-1].number + 1}" if self._loads else "*"
        ):
            self._loads += new_loads
        return list(self._loads)

    def exists(self) -> bool:
        """Return whether the path holds a committed load, even an empty one, or plain Parquet files."""
        return bool(self.loads()) or self._is_plain_parquet()

    def has(self, load_id: str | None) -> bool:
        """Return whether a load with this id has been committed."""
        return load_id is not None and any(
            load.load_id == load_id for load in self.loads()
        )

    def version(self) -> str | None:
        """Return the id of the current snapshot's base load."""
        return next((load.load_id for load in self.live_loads()), None)

    def live_loads(self, version: str | None = None) -> list[Load]:
        """Return the latest base load, or the latest with id ``version``, followed by its incremental loads."""
        versions: list[list[Load]] = []
        for load in self.loads():
            if load.kind == "replace" or not versions:
                versions.append([])
            versions[-1] = [
                *(earlier for earlier in versions[-1] if earlier.number < load.since),
                load,
            ]
        matching = [loads for loads in versions if version in (None, loads[0].load_id)]
        if version and not matching:
            raise InvalidInputError(f"{self.path}: no version {version}")
        return matching[-1] if matching else []

    def superseded(self) -> list[str]:
        """List the directories the current snapshot no longer references, for a retention policy to remove."""
        active_loads = set(self.live_loads())
        return [load.folder for load in self.loads() if load not in active_loads]

    def read(self, version: str | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier ``version``. Later loads do not affect it."""
        if loads := self.live_loads(version):
            return self._rows(loads)
        if self._is_plain_parquet():
            parquet_df = self.spark.read.parquet(escape_glob(self.path))
            return enforce_schema(
                parquet_df, self.schema or parquet_df.schema, self.path
            )
        if self.schema is None:
            raise InvalidInputError(f"{self.path}: no such table")
        return create_small_dataframe(self.spark, [], self.schema)

    def publish(self, name: str, version: str | None = None) -> None:
        """Register the snapshot that ``read`` would return as a catalog view, queryable with plain SQL."""
        loads = self.live_loads(version)
        columns = ", ".join(map(_quote_identifier, self._known_schema(loads).names))

        def build_select_sql(load: Load) -> str:
            quoted_path = _quote_identifier(
                escape_glob(qualify_path(self.spark, load.folder))
            )
            change_expr = "_change" if load.kind == "merge" else "'insert'"
            return f"SELECT {columns}, {change_expr} AS _change, {load.number} AS load FROM parquet.{quoted_path}"

        query = f"WITH written AS ({' UNION ALL '.join(map(build_select_sql, loads))}) SELECT {columns} FROM written stored"
        if any(load.kind == "merge" for load in loads):
            changed_sql = f"SELECT {', '.join(self.key)}, max(load) AS load FROM written WHERE _change <> 'insert'"
            key_match = " AND ".join(
                f"stored.{column} = changed.{column}" for column in self.key
            )
            query += f" ANTI JOIN ({changed_sql} GROUP BY ALL) changed ON {key_match} AND stored.load < changed.load"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {query} WHERE _change <> 'delete'"
        )

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist, preserving any plain Parquet data."""
        if not self.loads():
            self.replace(self.read())

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows without deduplicating, creating the table if it does not exist."""
        if not self.has(load_id):
            self._amend("append", self._checked(df), load_id)

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table atomically. Readers see the previous snapshot until the write commits."""
        self._write("replace", self._checked(df), load_id)

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key. Expects one row per key."""
        self._merge(self._checked(df).withColumn("_change", F.lit("upsert")), load_id)

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Atomically delete the rows matching the distinct ``keys`` and insert ``df``."""
        self._merge(self._as_changes(keys, self._checked(df)), load_id)

    def compact(self) -> None:
        """Rewrite the current snapshot as one directory of evenly sized files."""
        self._write("replace", self._arranged(self.read()), self.version())

    def _find_loads(self, pattern: str) -> list[Load]:
        matches = filter(
            None,
            map(
                _FOLDER.fullmatch,
                list_committed_subfolders(self.spark, self._root, f"{pattern}/*"),
            ),
        )
        return sorted(
            Load(int(m[1]), int(m[2]), m[3], m[4], f"{self._root}/{m[0]}")
            for m in matches
        )

    def _is_plain_parquet(self) -> bool:
        return not has_glob_match(self.spark, self.path, _NOTICE) and has_glob_match(
            self.spark, self.path, "[!_.]*"
        )

    def _as_changes(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        deletes = keys.select(*self.key, F.lit("delete").alias("_change"))
        return df.withColumn("_change", F.lit("insert")).unionByName(
            deletes, allowMissingColumns=True
        )

    def _merge(self, changes: DataFrame, load_id: str | None) -> None:
        """Write only the change rows (merge-on-read) to avoid rewriting the whole table."""
        if not self.key:
            raise ValueError(f"{self.path}: a merge needs a key")
        if not self.has(load_id):
            self._amend("merge", changes, load_id)

    def _amend(self, kind: str, df: DataFrame, load_id: str | None) -> None:
        if not self.loads() and self._is_plain_parquet():
            self.create()
        self._write(kind, df, load_id)
        if len(loads := self.live_loads()) > MAX_LIVE_LOADS:
            self._fold(loads)

    def _fold(self, loads: list[Load]) -> None:
        """Run size-tiered compaction, starting at the first load that is no larger than all later ones combined.

        A row is rewritten only when the data around it has doubled, so a few changes never rewrite a large table.
        Each remaining load is larger than all later ones combined, so the load count is logarithmic in table size.
        """
        sizes = [total_bytes(self.spark, load.folder) for load in loads]
        tail = next(
            (
                loads[start:]
                for start, size in enumerate(sizes)
                if size <= sum(sizes[start + 1 :])
            ),
            [],
        )
        if tail == loads:
            self.compact()
        elif merges := [load for load in tail if load.kind == "merge"]:
            changes = self._as_changes(self._changed_keys(merges), self._rows(tail))
            self._write("merge", self._arranged(changes), None, tail[0].since)
        elif tail:
            self._write("append", self._arranged(self._rows(tail)), None, tail[0].since)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            joins.sort_for_pruning(df, self.sort_by)
            if self.sort_by
            else df.hint("rebalance")
        )

    def _known_schema(self, loads: list[Load]) -> StructType | None:
        if self.schema is None and loads:
            self.schema = (
                self.spark.read.parquet(escape_glob(loads[0].folder))
                .drop("_change")
                .schema
            )
        return self.schema

    def _scan(self, loads: list[Load]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self._known_schema(loads), *_BOOKKEEPING])
        )
        return reader.option("basePath", self._root).parquet(
            *(escape_glob(load.folder) for load in loads)
        )

    def _changed_keys(self, merges: list[Load]) -> DataFrame:
        """Return each upserted or deleted key with the number of the latest load that superseded its rows."""
        if not self.key:
            merge_df = self.spark.read.parquet(escape_glob(merges[0].folder))
            self.key = merge_df.schema["_change"].metadata["key"]
        return (
            self._scan(merges)
            .filter("_change <> 'insert'")
            .groupBy(*self.key)
            .agg(F.max("load").alias("_hidden_by"))
        )

    def _rows(self, loads: list[Load]) -> DataFrame:
        df = self._scan(loads)
        if merges := [load for load in loads if load.kind == "merge"]:
            df, changed_keys = df.filter(
                "_change IS DISTINCT FROM 'delete'"
            ), self._changed_keys(merges)
            if (
                sum(total_bytes(self.spark, merge.folder) for merge in merges)
                <= joins.MAX_BROADCAST_BYTES
            ):
                changed_keys = F.broadcast(changed_keys)
            else:
                row_position_hash = F.xxhash64(
                    "_metadata.file_name", "_metadata.row_index"
                )
                df, changed_keys = joins.salt_for_lookup(
                    df, changed_keys, self.key, row_position_hash
                )
            key_match = " AND ".join(
                f"stored.{name} = changed.{name}"
                for name in changed_keys.drop("_hidden_by").columns
            )
            is_superseded = F.expr(f"{key_match} AND load < _hidden_by")
            df = df.alias("stored").join(
                changed_keys.alias("changed"), is_superseded, "left_anti"
            )
        return df.selectExpr(*map(_quote_identifier, self.schema.names))

    def _checked(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or self._known_schema(self.live_loads()) or df.schema
        df = enforce_schema(df, self.schema, self.path)
        for column in self.not_null:
            if not df.filter(F.isnull(column)).isEmpty():
                raise InvalidInputError(
                    f"{self.path}: column {column} must not be null"
                )
        return df

    def _write(
        self, kind: str, df: DataFrame, load_id: str | None, since: int | None = None
    ) -> None:
        if load_id and not re.fullmatch(_LOAD_ID, load_id):
            raise ValueError(
                f"load id {load_id!r} may hold only letters, digits, '_' and '-'"
            )
        if kind == "merge":
            # Store the merge key in column metadata for readers that know only the table's location.
            df = df.withMetadata("_change", {"key": self.key})
        attempt_id = uuid.uuid4().hex[:12]
        number = 1 + max((load.number for load in self.loads()), default=0)
        folder = f"{self._root}/load={number}/write={since or number}.{kind}.{load_id or attempt_id}.{attempt_id}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        if not has_glob_match(self.spark, self.path, _NOTICE):
            write_text(self.spark, f"{self.path}/{_NOTICE}", _NOTICE_TEXT)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def read_table(
    spark: SparkSession, source: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a catalog table by name or, if ``source`` contains ``/``, the ``Table`` or plain Parquet at that path."""
    if "/" in source:
        table = Table(spark, source)
        df = table.read() if table.loads() else spark.read.parquet(source)
    else:
        df = spark.table(source)
    renames = {
        old: new
        for old, new in _EXPORT_NAMES.items()
        if old in df.columns and new not in df.columns
    }
    return require_columns(
        df.withColumnsRenamed(renames) if renames else df, required, source
    )
