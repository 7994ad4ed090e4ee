"""Versioned table storage with an atomic publish of several tables at once.

Tables live under `<root>/v/<version>/<table>` as Parquet. A manifest names, for
every table, the folder readers should use. A publish writes all new tables first
and then adds one new manifest file `<root>/_manifest/<version>.json` by rename,
so readers see either every table of a publish or none. Older versions stay
readable; a single writer per root is assumed.

A table can also consist of layers: a first folder and later ones that replace or add
rows by a key. A small change then writes one small folder and leaves the stored
files alone; `compact` folds the layers into one folder again.

A keyed table can also be kept as stored rows and changes: each batch of records adds one
folder with what it says about its keys, and readers merge them. A load then writes no more
than it brings, however large the table is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundwise.operators.merge import last_of_all, with_changes

BUCKET = "key_bucket"
MOST_CHANGES = 16  # folders of changes; more are merged into one
MOST_OPEN_BUCKETS = 32  # files a task writes at once; for more buckets it sorts its rows instead


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: to a hidden temporary name, then rename."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {path}: it already exists")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a manifest) through the file system, without a Spark job."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging output)."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@contextmanager
def one_file_per_bucket(spark: SparkSession, num_buckets: int):
    """Let each task keep a file open for every bucket and write rows as they come.

    Otherwise it sorts all its rows by bucket first, and whole project rows soon exceed its
    memory and go to disk once more.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    if num_buckets <= MOST_OPEN_BUCKETS:
        spark.conf.set(setting, str(num_buckets + 1))  # at the limit itself Spark begins to sort
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


class Warehouse:
    """A folder of versioned Parquet tables with an atomic multi-table publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- manifest ---------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def version(self) -> int:
        names = [n for n in list_names(self.spark, self._manifest_dir()) if n.endswith(".json") and not n.startswith(".")]
        return max((int(n[:-5]) for n in names), default=0)

    def manifest(self) -> dict[str, str]:
        v = self.version()
        if v == 0:
            return {}
        return json.loads(read_text(self.spark, f"{self._manifest_dir()}/{v:012d}.json"))

    def meta(self, name: str) -> dict:
        return dict(self.manifest().get(f"_meta_{name}", {}))

    def has(self, table: str) -> bool:
        return table in self.manifest()

    def entry(self, table: str):
        m = self.manifest()
        if table not in m:
            raise KeyError(f"table {table!r} is not published in {self.root}")
        return m[table]

    def path(self, table: str) -> str:
        entry = self.entry(table)
        if isinstance(entry, dict):
            raise TypeError(f"table {table!r} has more than one folder")
        return entry

    def read(self, table: str) -> DataFrame:
        entry = self.entry(table)
        return read_entry(self.spark, entry)

    # -- writing ----------------------------------------------------------
    def stage(self) -> "Staging":
        return Staging(self)


class Staging:
    """Tables written for one publish; nothing is visible until `publish()`."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.base_version = warehouse.version()
        self.token = uuid.uuid4().hex[:12]
        self.tables: dict[str, str] = {}

    def folder(self, table: str) -> str:
        return f"{self.warehouse.root}/v/{self.token}/{table}"

    def write(self, table: str, df: DataFrame, *, partition_by=None, mode: str = "error") -> str:
        path = self.folder(table)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.tables[table] = path
        return path

    def add(self, table: str, path: str) -> None:
        self.tables[table] = path

    def write_buckets(
        self,
        table: str,
        df: DataFrame,
        num_buckets: int,
        keep: Mapping[str, str] | None = None,
        kept_rows: Mapping[str, int] | None = None,
    ) -> dict:
        """Write `df` (with a BUCKET column) as one folder per bucket it holds; the
        table's other buckets are the `keep` folders of an earlier version, whose row
        counts `kept_rows` are carried over. The entry records rows per bucket."""
        spark = self.warehouse.spark
        path = self.folder(table)
        with one_file_per_bucket(spark, num_buckets):
            df.write.mode("error").partitionBy(BUCKET).parquet(path)
        written = {
            name.split("=", 1)[1]: f"{path}/{name}"
            for name in list_names(spark, path)
            if name.startswith(f"{BUCKET}=")
        }
        # Rows per written bucket, from the new files only (kept buckets keep their counts).
        counts = {}
        if written:
            counts = {str(r[0]): int(r[1]) for r in spark.read.parquet(path).groupBy(BUCKET).count().collect()}
        kept = dict(keep or {})
        old_rows = dict(kept_rows or {})
        entry = {
            "buckets": num_buckets,
            "schema": df.drop(BUCKET).schema.json(),
            "parts": {**kept, **written},
            "rows": {**{b: old_rows.get(b, 0) for b in kept}, **counts},
        }
        self.tables[table] = entry
        return entry

    def write_layer(self, table: str, df: DataFrame, key: str) -> None:
        """Lay rows over the published table: a row replaces the one with its `key`, or
        is added if there is none."""
        entry = self.warehouse.entry(table)
        layers = entry["layers"] if isinstance(entry, dict) else [entry]
        self.tables[table] = {"layers": [*layers, self.write(table, df)], "key": key}

    def write_changes(self, table: str, records: DataFrame, keys: Sequence[str], reset_on_touch: Sequence[str] = ()) -> DataFrame:
        """Add `last_records` of a batch to the published table, whose stored rows stay where
        they are. Returns the rows written."""
        spark, path = self.warehouse.spark, self.folder(table)
        entry = changeable(self.warehouse.entry(table), keys, reset_on_touch)
        records.write.mode("error").parquet(path)
        written, changes = spark.read.parquet(path), [*entry["changes"], path]
        if len(changes) > MOST_CHANGES:
            changes = [f"{path}-merged"]
            last_of_all(spark.read.parquet(*entry["changes"], path), keys).write.mode("error").parquet(changes[0])
        self.tables[table] = {**entry, "changes": changes}
        return written

    def set_meta(self, name: str, value: dict) -> None:
        """Publish a small JSON document with the tables (e.g. stream progress)."""
        self.tables[f"_meta_{name}"] = value

    def publish(self) -> int:
        wh = self.warehouse
        if wh.version() != self.base_version:
            raise RuntimeError("another publish happened since this staging began")
        merged = dict(wh.manifest())
        merged.update(self.tables)
        new_version = self.base_version + 1
        write_text(wh.spark, f"{wh._manifest_dir()}/{new_version:012d}.json", json.dumps(merged, sort_keys=True))
        return new_version

    def discard(self) -> None:
        delete_own(self.warehouse.spark, f"{self.warehouse.root}/v/{self.token}")


def has_changes(entry) -> bool:
    return isinstance(entry, dict) and "changes" in entry


def changeable(entry, keys: Sequence[str], reset_on_touch: Sequence[str] = ()) -> dict:
    """The entry of a table as one that changes can be added to."""
    return entry if has_changes(entry) else {"stored": entry, "changes": [], "keys": list(keys), "reset": list(reset_on_touch)}


def stored_rows(entry):
    """Entry of a table's stored rows, without changes."""
    return entry["stored"] if has_changes(entry) else entry


def read_entry(spark: SparkSession, entry) -> DataFrame:
    """The table that an entry of the manifest stands for."""
    if has_changes(entry):
        return read_changed(spark, entry)
    if isinstance(entry, dict):
        return read_layers(spark, entry) if "layers" in entry else read_buckets(spark, entry)
    return spark.read.parquet(entry)


def read_changed(spark: SparkSession, entry: dict, *, among: DataFrame | None = None, with_arrival: bool = False) -> DataFrame:
    """Stored rows with their changes; only those whose keys are `among` the given ones, if any.
    `with_arrival` as in `with_changes`."""
    stored = read_entry(spark, entry["stored"])
    if not entry["changes"]:
        return stored if among is None else stored.join(among, entry["keys"], "left_semi")
    changes = spark.read.parquet(*entry["changes"])
    if among is not None:
        stored, changes = (t.join(among, entry["keys"], "left_semi") for t in (stored, changes))
    return with_changes(stored, changes, entry["keys"], entry["reset"], with_arrival)


def read_buckets(spark: SparkSession, entry: dict, buckets=None) -> DataFrame:
    """Rows of a bucketed table, or only of the given buckets (others are not read)."""
    schema = T.StructType.fromJson(json.loads(entry["schema"]))
    parts = entry["parts"]
    chosen = sorted(parts) if buckets is None else sorted(str(b) for b in buckets if str(b) in parts)
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[parts[b] for b in chosen])


def read_layers(spark: SparkSession, entry: dict) -> DataFrame:
    """The current rows of a layered table: of each key, the one in its latest layer."""
    key, later, current = entry["key"], None, None
    for path in reversed(entry["layers"]):
        rows = spark.read.parquet(path)
        kept = rows if later is None else rows.join(later, key, "left_anti")
        later = rows.select(key) if later is None else later.union(rows.select(key))
        current = kept if current is None else current.unionByName(kept)
    return current


def compact(warehouse: Warehouse, table: str) -> None:
    """Publish a layered table as a single folder."""
    publish_tables(warehouse, {table: warehouse.read(table)})


def publish_tables(warehouse: Warehouse, frames: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write every frame, then publish them together; on error publish nothing."""
    staging = warehouse.stage()
    try:
        for name, df in frames.items():
            staging.write(name, df)
        staging.publish()
    except BaseException:
        staging.discard()
        raise
    return dict(staging.tables)
