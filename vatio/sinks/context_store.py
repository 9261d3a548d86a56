"""A versioned context store with all-or-nothing commits across its eight tables.

Parquet tables have no multi-table transactions.  Each commit therefore
writes its rows under ``runs/<run_id>/<table>``, then a ``_TABLES`` file that
lists the runs whose rows make up each table, and only then replaces the small
``_CURRENT`` pointer file by an atomic rename.  Appending writes the new rows
alone; replacing a table starts its list again.  Readers resolve ``_CURRENT``
and never see a partial commit; a failed commit leaves the previous run
current.  Earlier runs are kept (nothing is deleted), which also gives an
audit trail.

Constraints the files cannot enforce (required columns, primary and unique
keys, foreign keys, ranges) are checked before a commit with the store's
quality rules; a commit that adds violations is refused.  Those that the
stored rows already have stay as they are and don't stand in its way, and
tables that a commit doesn't touch aren't checked again.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import quality as Q
from vatio.schemas import STORE_SCHEMAS

TABLES = list(STORE_SCHEMAS)
#: Violations of each check that an error shows; it always counts all.
EXAMPLES = 20


class ConstraintViolation(Exception):
    """``total`` violations, of which ``examples`` holds a few of each check."""

    def __init__(self, total: int, examples: list):
        super().__init__(f"{total} constraint violation(s), first: {examples[:3]}")
        self.total = total
        self.examples = examples


class ContextStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- file system helpers (Hadoop FS, so shared stores work) ------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        reader.close()
        return line

    # -- runs ------------------------------------------------------------------------
    def current_run(self) -> str | None:
        return self._read_text(os.path.join(self.root, "_CURRENT"))

    def exists(self) -> bool:
        return self.current_run() is not None

    def _run_path(self, run: str, table: str) -> str:
        return os.path.join(self.root, "runs", run, table)

    def _places(self) -> dict[str, list[str]]:
        """The runs whose rows make up each table; a table without rows is absent."""
        run = self.current_run()
        return {} if run is None else json.loads(self._read_text(os.path.join(self.root, "runs", run, "_TABLES")))

    def _read(self, name: str, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], STORE_SCHEMAS[name])
        return self.spark.read.schema(STORE_SCHEMAS[name]).parquet(*[self._run_path(run, name) for run in runs])

    def table(self, name: str) -> DataFrame:
        return self._read(name, self._places().get(name, []))

    def tables(self) -> dict[str, DataFrame]:
        places = self._places()
        return {t: self._read(t, places.get(t, [])) for t in TABLES}

    def provision(self, replace: bool = False) -> str:
        """Create the store and its eight empty tables when absent; start empty again only on request.

        Starting again makes a new, empty run current; earlier runs stay on disk.
        """
        if self.exists() and not replace:
            return self.current_run()
        return self._publish(uuid.uuid4().hex, {})

    def _write(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Store rows in the folder of a run that no reader sees yet, and read them back."""
        columns = [column.split() for column in STORE_SCHEMAS[name].split(", ")]
        rows.select(*[F.col(c).cast(kind) for c, kind in columns]).write.mode("errorifexists").parquet(self._run_path(run, name))
        return self._read(name, [run])

    def _publish(self, run: str, places: dict[str, list[str]], source: str | None = None) -> str:
        """Make a run current."""
        if source is not None:
            self._write_text(os.path.join(self.root, "runs", run, "_SOURCE"), source)
        self._write_text(os.path.join(self.root, "runs", run, "_TABLES"), json.dumps(places))
        tmp = os.path.join(self.root, f"_CURRENT.{run}")
        self._write_text(tmp, run)
        fs, src = self._fs(tmp)
        _, dst = self._fs(os.path.join(self.root, "_CURRENT"))
        # Rename over the pointer: the switch to the new run is one metadata operation.
        jvm = self.spark.sparkContext._jvm
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.spark.sparkContext._jsc.hadoopConfiguration())
        opts = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(src, dst, opts)
        return run

    def check(self, changes: dict[str, DataFrame], stored: dict[str, DataFrame], mode: str = "append") -> None:
        """Raise ``ConstraintViolation`` if ``changes`` break a rule where the stored rows don't yet."""
        full = {name: stored[name].unionByName(changes[name]) if mode == "append" and name in changes else changes.get(name, stored[name])
                for name in stored}

        def named(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
            return {f"ctx_{name}": rows for name, rows in tables.items()}

        touched = {name: stored[name] for name in changes}
        found = [Q.duplicate_keys(named({name: full[name] for name in changes})).exceptAll(Q.duplicate_keys(named(touched)))]
        if mode == "append":  # new rows can't orphan stored ones
            found += [Q.missing_required(named(changes)), Q.orphan_references(named(full), named(changes))]
        else:
            found += [Q.missing_required(named(changes)).exceptAll(Q.missing_required(named(touched))),
                      Q.orphan_references(named(full)).exceptAll(Q.orphan_references(named(stored)))]
        if changes.keys() & {"anomalies", "energy_bills"}:
            none = {name: stored[name].where("false") for name in ("anomalies", "energy_bills")}
            before = none if mode == "append" else none | touched
            now, then = (Q.range_violations(t["anomalies"], t["energy_bills"]) for t in (none | changes, before))
            found.append(now.exceptAll(then))
        found = [rows for rows in found if rows is not None]
        total = reduce(DataFrame.unionAll, [rows.select(F.lit(1)) for rows in found]).count()
        if total:
            raise ConstraintViolation(total, [tuple(r) for rows in found for r in rows.limit(EXAMPLES).collect()])

    def last_source(self) -> str | None:
        """The source marker recorded by the current run's commit (e.g. the last applied batch)."""
        run = self.current_run()
        return None if run is None else self._read_text(os.path.join(self.root, "runs", run, "_SOURCE"))

    def commit(self, changes: dict[str, DataFrame], mode: str = "append", source: str | None = None) -> str | None:
        """Apply ``changes`` (rows per table) to the current run as one all-or-nothing commit.

        ``mode='append'`` adds the rows to the stored ones, ``'replace'`` uses
        them as the new content.  Tables without changes are carried over.
        Returns the new run id, or ``None`` when no table gains a row.
        """
        run = uuid.uuid4().hex
        # The rows are computed once: written where no reader looks yet, then checked from there.
        written = {name: self._write(run, name, rows) for name, rows in changes.items()}
        if mode == "append":
            written = {name: rows for name, rows in written.items() if not rows.isEmpty()}
        if not written:
            return None
        self.check(written, self.tables(), mode)
        places = self._places()
        for name in written:
            places[name] = [*(places.get(name, []) if mode == "append" else []), run]
        return self._publish(run, places, source)
