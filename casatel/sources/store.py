"""Month-partitioned stored tables, replaced by versions, never in place.

Layout of one table under a store folder:

    {store}/{table}/data/{write_id}.{attempt}/month=YYYY_MM/part-*.parquet
    {store}/{table}/_manifest/{version:08d}.json

A manifest lists, per month, the data folders that hold the month's rows,
and the write ids already committed. A run that writes several tables names
one of them, committed last, in the manifests of the others (`parts`): its rows
there count once that table lists the run's write id. Readers take the newest manifest, so a
rewrite (retention, purge, compaction) writes its new months first and then
publishes one new manifest: the old layout stays readable until the new one
is complete, and no job overwrites files it is reading. Each append writes a
folder of its own; one with a write id that was used before replaces that write's
rows, so a replayed micro-batch is consumed again and still counts once. Unchanged months keep their folders, so a rewrite touches only the
affected months.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casatel.functions.timefmt import month_key
from casatel.session import configure


# Month key of an unpartitioned table's single entry.
SNAPSHOT = "*"
# Month key of rows without a timestamp, as Spark names their folder.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
# Write id under which a store takes in the rows that a table had before.
GIVEN = "given"


class Taken(RuntimeError):
    """Another writer published this version first."""


class _FS:
    """Hadoop FileSystem access from the driver (metadata only, never data)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def list_names(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_new(self, p: str, text: str) -> None:
        """Write a new file; fails if it already exists (a concurrent writer)."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        tpath, fs = self._path(tmp)
        out = fs.create(tpath, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        dest, _ = self._path(p)
        # A local file system would replace the file.
        if fs.exists(dest) or not fs.rename(tpath, dest):
            raise Taken(f"could not publish {p}: it exists already")

    def delete(self, p: str) -> None:
        path, fs = self._path(p)
        fs.delete(path, True)

    def size_of(self, p: str) -> int:
        path, fs = self._path(p)
        if not fs.exists(path):
            return 0
        return int(fs.getContentSummary(path).getLength())


class TableStore:
    """The stored tables of one store folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self.fs = _FS(spark)

    # -- manifests -------------------------------------------------------
    def _table_dir(self, table: str) -> str:
        return f"{self.path}/{table}"

    def manifest(self, table: str) -> dict | None:
        names = [n for n in self.fs.list_names(f"{self._table_dir(table)}/_manifest") if n.endswith(".json")]
        if not names:
            return None
        return json.loads(self.fs.read_text(f"{self._table_dir(table)}/_manifest/{names[-1]}"))

    def has_table(self, table: str) -> bool:
        return self.manifest(table) is not None

    def took_in(self, table: str) -> bool:
        """Whether the store holds the rows that the table had before."""
        return GIVEN in (self.manifest(table) or {}).get("writes", [])

    def version(self, table: str) -> int:
        return (self.manifest(table) or {}).get("version", 0)

    def _publish(self, table: str, months: dict, writes: list[str], previous: dict | None, parts: dict[str, str] | None = None) -> None:
        version = (previous or {}).get("version", 0) + 1
        parts = (previous or {}).get("parts", {}) | (parts or {})
        body = json.dumps({"version": version, "months": months, "writes": writes, "parts": parts}, sort_keys=True)
        self.fs.write_new(f"{self._table_dir(table)}/_manifest/{version:08d}.json", body)

    def _unfinished(self, manifest: dict | None) -> list[str]:
        """Writes of runs that are still going on or broke off."""
        parts = (manifest or {}).get("parts", {})
        finished = {t: set((self.manifest(t) or {}).get("writes", [])) for t in set(parts.values())}
        return [w for w, t in parts.items() if w not in finished[t]]

    # -- reading ---------------------------------------------------------
    def months_between(self, table: str, start: Column | None, end: Column | None) -> list[str]:
        """The stored months that can hold timestamps from `start` up to, but not at, `end`; None leaves a side open."""
        before = None if end is None else end - F.make_dt_interval(secs=F.lit(0.000001))
        keys = [F.lit(None).cast("string") if t is None else month_key(t) for t in (start, before)]
        first, last = self.spark.range(1).select(keys[0].alias("first"), keys[1].alias("last")).first()
        return [m for m in self.month_dirs(table) if (first is None or m >= first) and (last is None or m <= last)]

    def month_dirs(self, table: str, months=None) -> dict[str, list[str]]:
        manifest = self.manifest(table)
        m = self._without(manifest, self._unfinished(manifest))
        if months is not None:
            wanted = set(months)
            m = {k: v for k, v in m.items() if k in wanted}
        return m

    def read(self, table: str, schema: T.StructType, months=None) -> DataFrame:
        """Rows of the current version that finished runs wrote; `months` limits the scan to those months."""
        dirs = [f"{self._table_dir(table)}/{d}" for ds in self.month_dirs(table, months).values() for d in ds]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    def read_write(self, table: str, write_id: str, schema: T.StructType) -> DataFrame:
        """Rows one write added (for reading back what a job just stored)."""
        prefix = f"data/{write_id}."
        dirs = [f"{self._table_dir(table)}/{d}" for ds in self.month_dirs(table).values() for d in ds
                if d.startswith(prefix)]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    # -- writing ---------------------------------------------------------
    def _write_months(self, table: str, df: DataFrame, write_id: str, ts_col: str,
                      sort_cols: list | None) -> dict[str, str]:
        target = f"{self._table_dir(table)}/data/{write_id}"
        out = df.withColumn("month", month_key(F.col(ts_col)))
        if sort_cols:
            # Range-partition on (month, sensor, time): each output task holds
            # a contiguous slice of one month, so files stay sorted and sized.
            out = out.repartitionByRange(F.col("month"), *sort_cols).sortWithinPartitions(F.col("month"), *sort_cols)
        out.write.mode("overwrite").partitionBy("month").parquet(target)
        months = {}
        for name in self.fs.list_names(target):
            if name.startswith("month="):
                months[name[len("month="):]] = f"data/{write_id}/{name}"
        return months

    def write(self, table: str, df: DataFrame, write_id: str, ts_col: str = "timestamp") -> dict[str, str]:
        """Write df's rows by month without publishing them; returns each month's folder."""
        return self._write_months(table, df, f"{write_id}.{uuid.uuid4().hex[:8]}", ts_col, None)

    def read_unpublished(self, table: str, months: dict[str, str], schema: T.StructType) -> DataFrame:
        dirs = [f"{self._table_dir(table)}/{d}" for d in months.values()]
        return self.spark.read.schema(schema).parquet(*dirs) if dirs else self.spark.createDataFrame([], schema)

    def commit(self, table: str, write_id: str, new: dict[str, str], part_of: str | None = None, version: int | None = None) -> bool:
        """Publish written months as the rows of this write id, in place of any that it had.

        With `part_of` they count once that table lists the write id. With `version` nothing is
        published, and the result is False, if the table is no longer at that version."""
        while True:
            current = self.manifest(table)
            if version is not None and version != (current or {}).get("version", 0):
                return False
            layout = self._without(current, [write_id])
            for m, d in new.items():
                layout.setdefault(m, []).append(d)
            writes = [w for w in (current or {}).get("writes", []) if w != write_id]
            try:
                self._publish(table, layout, [*writes, write_id], current, {write_id: part_of} if part_of else None)
                return True
            except Taken:
                continue

    def append(self, table: str, df: DataFrame, write_id: str, ts_col: str = "timestamp", part_of: str | None = None) -> None:
        """Append rows by month; a write id that was used before has its rows replaced, as a replay needs."""
        self.commit(table, write_id, self.write(table, df, write_id, ts_col), part_of)

    @staticmethod
    def _without(manifest: dict | None, write_ids) -> dict[str, list[str]]:
        """The months and folders of a manifest without those of some writes."""
        gone = tuple(f"data/{w}." for w in write_ids)
        layout = {k: [d for d in v if not d.startswith(gone)] for k, v in (manifest or {}).get("months", {}).items()}
        return {k: v for k, v in layout.items() if v}

    def replace_months(self, table: str, df: DataFrame, months, ts_col: str = "timestamp",
                       sort_cols: list | None = None, write_id: str | None = None) -> None:
        """Replace the given months with df's rows (months left without rows are dropped).

        Rows of unfinished runs, which df cannot hold, stay as they are."""
        current = self.manifest(table)
        unfinished = tuple(f"data/{w}." for w in self._unfinished(current))
        write_id = write_id or f"rewrite-{uuid.uuid4().hex[:12]}"
        new = self._write_months(table, df, write_id, ts_col, sort_cols)
        layout = {k: list(v) for k, v in (current or {}).get("months", {}).items()}
        for m in set(months) | set(new):
            kept = [d for d in layout.pop(m, []) if d.startswith(unfinished)] + ([new[m]] if m in new else [])
            if kept:
                layout[m] = kept
        self._publish(table, layout, (current or {}).get("writes", []) + [write_id], current)

    def write_snapshot(self, table: str, df: DataFrame, write_id: str | None = None) -> None:
        """Publish df as the whole new version of an unpartitioned table."""
        current = self.manifest(table)
        write_id = write_id or f"snapshot-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(f"{self._table_dir(table)}/data/{write_id}")
        self._publish(table, {SNAPSHOT: [f"data/{write_id}"]}, (current or {}).get("writes", []) + [write_id], current)

    def month_sizes(self, table: str) -> dict[str, int]:
        return {
            m: sum(self.fs.size_of(f"{self._table_dir(table)}/{d}") for d in ds)
            for m, ds in self.month_dirs(table).items()
        }


def months_of(df: DataFrame, ts_col: str = "timestamp") -> list[str]:
    """Distinct months present in df (a small aggregate collected to the driver)."""
    return sorted(r[0] for r in df.select(month_key(F.col(ts_col))).distinct().collect() if r[0] is not None)
