"""The warehouse: raw and clean Parquet tables, published views and SQL.

Layout under one location on shared storage::

    <location>/raw/<table>      landed dumps as text, placeholders kept
    <location>/clean/<table>    typed, with real NULLs
    <location>/changes/<table>  what daily deltas changed since, one row per key

Each stored table is also registered in the session catalog as an external
table ``raw.<table>`` or ``clean.<table>``, and registering again on a new
session ("opening" the warehouse) finds the same files. Writes replace a
table wholly, so reruns never append. Daily deltas leave a clean table's files as they
are: the newest row of each changed key is kept beside it under ``changes/<table>``, and
readers of the clean table see both merged. The nine views and the clean tables are
published as temporary views under their bare names for analysts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import views as V
from marquee.operators.clean import clean_table
from marquee.operators.deltas import apply_changes, count_changes, newest_changes
from marquee.operators.history import ratings_as_of, upsert_ratings
from marquee.operators.quality import credit_rules, dedupe_rows, split_valid, title_rules, with_reason
from marquee.schemas import CATALOGUE_TABLES, DUMP_SUFFIX, PLACEHOLDER, ROW_KEYS
from marquee.session import finished_at, materialise, modified_at, path_exists, work_root
from marquee.sources import delimited, landing
from marquee.sources.catalogue import Catalogue

RAW = "raw"
CLEAN = "clean"
QUALITY = "quality"
CHANGES = "changes"
CURRENT_RATINGS = "current_ratings"

# Most rows of a stored file, however many one task writes.
FILE_ROWS = 2_000_000


class Warehouse:
    """Raw, clean and quality tables stored under ``location``.

    ``raw_root`` points the raw layer at existing Parquet tables
    ``<raw_root>/<table>.parquet`` instead, which are then only read.
    """

    def __init__(self, spark: SparkSession, location: str, raw_root: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.raw_root = raw_root.rstrip("/") if raw_root else None

    def path(self, layer: str, name: str) -> str:
        if layer == RAW and self.raw_root:
            return f"{self.raw_root}/{name}.parquet"
        return f"{self.location}/{layer}/{name}"

    def stored(self, layer: str, names) -> dict[str, DataFrame]:
        """The files of those of the named tables that exist. Opening a table runs a job that reads
        its schema, so what is found here is best used and not opened again."""
        found = {}
        for name in names:
            try:
                found[name] = self.spark.read.parquet(self.path(layer, name))
            except AnalysisException:
                continue
        return found

    def has_table(self, layer: str, name: str) -> bool:
        return bool(self.stored(layer, [name]))

    def register(self, layer: str, name: str, stored_as: str | None = None, schema: StructType | None = None) -> DataFrame:
        """(Re-)register a stored table in the catalog as ``layer.name``; with changes beside it, as a view of both.

        Its schema is read from its files unless given.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            kind = "VIEW" if self.spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} `{layer}`.`{name}`")
        path = self.path(layer, stored_as or name)
        changes = self.path(CHANGES, self.slots(CHANGES, name)[1])
        if layer == CLEAN and finished_at(self.spark, changes):
            columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(path).columns)
            self.spark.sql(
                f"CREATE VIEW `{layer}`.`{name}` AS SELECT {columns} FROM parquet.`{path}` "
                f"LEFT ANTI JOIN parquet.`{changes}` USING ({', '.join(ROW_KEYS[name])}) "
                f"UNION ALL SELECT {columns} FROM parquet.`{changes}` WHERE NOT removed"
            )
        else:
            self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet", schema=schema)
        return self.spark.table(f"`{layer}`.`{name}`")

    def replace_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Create or wholly replace table ``layer.name`` with the rows of ``df``."""
        self._write(df, layer, name)
        return self.register(layer, name, schema=df.schema)

    def _write(self, df: DataFrame, layer: str, name: str) -> None:
        if layer == RAW and self.raw_root:
            raise ValueError("the raw layer of this warehouse is read-only")
        df.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(self.path(layer, name))

    def slots(self, layer: str, name: str) -> list[str]:
        """The two folders of a table that is merged with new rows: the one finished last comes second.

        A merge reads that one and writes the other, so one that fails leaves the table as it was.
        """
        return sorted((f"{name}_a", f"{name}_b"), key=lambda slot: finished_at(self.spark, self.path(layer, slot)))

    def replace_tables(self, tables: dict[str, DataFrame], layer: str, workers: int = 8) -> dict[str, DataFrame]:
        """Replace several tables of one layer, writing them as concurrent Spark
        jobs (one task reads the lines of a gzip dump, so one table at a time
        would leave most of the cluster idle), then register and return them."""
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
            for future in [pool.submit(self._write, df, layer, name) for name, df in tables.items()]:
                future.result()
        return {name: self.register(layer, name, schema=df.schema) for name, df in tables.items()}

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored table; of a clean one, its state after all deltas applied so far."""
        stored = self.spark.read.parquet(self.path(layer, name))
        return self._changed(stored, name) if layer == CLEAN else stored

    def _changed(self, stored: DataFrame, name: str) -> DataFrame:
        """The stored clean table ``name`` after all deltas applied so far."""
        changes = self.changes(name) if name in ROW_KEYS else None
        return stored if changes is None else apply_changes(stored, changes, ROW_KEYS[name])

    def changes(self, name: str) -> DataFrame | None:
        """The newest delta row of each changed key of a clean table, if any deltas were applied."""
        path = self.path(CHANGES, self.slots(CHANGES, name)[1])
        return self.spark.read.parquet(path) if finished_at(self.spark, path) else None

    def open(self, names=None) -> list[str]:
        """Register every stored raw and clean table (or those of ``names``) again, and the views over them."""
        found, merged = [], self.slots(CLEAN, CURRENT_RATINGS)[1]
        if (not names or CURRENT_RATINGS in names) and finished_at(self.spark, self.path(CLEAN, merged)):
            self.register(CLEAN, CURRENT_RATINGS, merged)
            found.append(f"{CLEAN}.{CURRENT_RATINGS}")
        names = names or sorted({*self.raw_tables(), *CATALOGUE_TABLES})
        for layer in (RAW, CLEAN):
            for name in names:
                if self.has_table(layer, name):
                    self.register(layer, name)
                    found.append(f"{layer}.{name}")
        if all(self.has_table(CLEAN, name) for name in CATALOGUE_TABLES):
            self.publish()
        return found

    # -- loading -------------------------------------------------------------

    def load_directory(self, folder: str, suffix: str = DUMP_SUFFIX, partitions: int | None = None) -> DataFrame:
        """Load every dump file in ``folder`` into its own raw table.

        Files are found by a listing (contents are not read for it); only
        names ending in ``suffix`` load, and the table name is the file name
        without the suffix, dots turned into underscores. Two files naming the
        same table are an error. Returns table_name, row_count, column_count.
        """
        listing = landing.list_files(self.spark, folder)
        files = (
            listing.select("path", landing.file_name("path").alias("file_name"))
            .where(F.col("file_name").endswith(suffix))
            .select("path", landing.table_name_of(F.col("file_name"), suffix).alias("table_name"))
        )
        # One row per landed file: the listing is small and bounded by the
        # number of files, not by their contents.
        plan = sorted((r["table_name"], r["path"]) for r in files.collect())
        names = [t for t, _ in plan]
        clashes = sorted({t for t in names if names.count(t) > 1})
        if clashes:
            raise ValueError(f"several files map to the same table: {clashes}")
        read = {t: delimited.read_gzip_dump if path.endswith(".gz") else delimited.read_dump for t, path in plan}
        loaded = self.replace_tables({t: read[t](self.spark, path, partitions=partitions) for t, path in plan}, RAW)
        counts = []
        for table_name, raw in loaded.items():
            counts.append(
                raw.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(table_name).alias("table_name"),
                    F.col("row_count").cast("bigint"),
                    F.lit(len(raw.columns)).cast("int").alias("column_count"),
                )
            )
        if not counts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
        return reduce(DataFrame.unionByName, counts)

    # -- cleaning ------------------------------------------------------------

    def raw_tables(self) -> list[str]:
        """Names of the stored raw tables."""
        return list(self._stored_raw())

    def _stored_raw(self) -> dict[str, DataFrame]:
        """The stored raw tables. A read-only raw layer can lie beside other data,
        so there only catalogue tables count."""
        if self.raw_root or not path_exists(self.spark, f"{self.location}/{RAW}"):
            return self.stored(RAW, CATALOGUE_TABLES)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{RAW}")
        stored = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        return self.stored(RAW, sorted(s.getPath().getName() for s in stored))

    def build_clean_layer(self, names=None, refresh: bool = False, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Write a clean table for every raw table, or those of ``names``; raw is only read.

        Cells equal to ``placeholder`` become NULL. An existing clean table is
        kept unless ``refresh`` is true; a rebuilt one forgets the deltas applied
        to it. Returns the clean ``title_basics`` (None when there is none).
        """
        raw = self.stored(RAW, names) if names else self._stored_raw()
        rebuild = [name for name in raw if refresh or not self.has_table(CLEAN, name)]
        for name in rebuild:
            changes = self.changes(name)
            if changes is not None:  # they belong to the table that is replaced
                self._write(changes.limit(0), CHANGES, self.slots(CHANGES, name)[0])
        self.replace_tables({name: clean_table(raw[name], name, placeholder) for name in rebuild}, CLEAN)
        for name in raw:
            if name not in rebuild:
                self.register(CLEAN, name)
        titles = self.stored(CLEAN, ["title_basics"])
        return self._changed(titles["title_basics"], "title_basics") if titles else None

    def outdated(self) -> list[str]:
        """Raw tables without a clean table, or with one older than themselves."""
        clean = lambda name: finished_at(self.spark, self.path(CLEAN, name))
        return [n for n in self.raw_tables() if clean(n) <= modified_at(self.spark, self.path(RAW, n))]

    def apply_deltas(self, deltas: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
        """Bring the clean tables and the published views up to date from raw ``deltas`` by table name.

        Rows dated after ``as_of`` are left for later. The newest row of each key wins
        whatever order deltas come in, and applying them again changes nothing. Only rows
        of changed keys are written. Pass no deltas older than the dump the clean table
        was built from. Returns table_name, inserted, changed, deleted and total_rows,
        which compare each table with the dump.
        """

        def merge(name: str) -> None:
            delta = clean_table(deltas[name], name)
            if as_of is not None:
                delta = delta.where(F.col("dumpDate") <= F.lit(as_of))
            known = self.changes(name)
            rows = delta if known is None else known.unionByName(delta)
            self._write(newest_changes(rows, ROW_KEYS[name]), CHANGES, self.slots(CHANGES, name)[0])

        with ThreadPoolExecutor(max_workers=len(deltas)) as pool:
            list(pool.map(merge, deltas))
        for name in deltas:
            self.register(CLEAN, name)
        self.publish()
        counts = [
            count_changes(self.spark.read.parquet(self.path(CLEAN, n)), self.changes(n), ROW_KEYS[n]).select(F.lit(n).alias("table_name"), "*")
            for n in deltas
        ]
        return reduce(DataFrame.unionByName, counts)

    # -- publishing ----------------------------------------------------------

    def publish(self) -> dict[str, DataFrame]:
        """Register the clean tables and the nine views under their bare names,
        replacing any earlier registration."""
        clean = self.stored(CLEAN, CATALOGUE_TABLES)
        return publish_tables({name: self._changed(table, name) for name, table in clean.items()})

    def export_views_csv(self, folder: str) -> DataFrame:
        return export_views_csv(self.publish(), folder, self.spark)

    def write_validated_titles(self) -> DataFrame:
        """Split raw titles into ``quality.title_basics_valid`` and
        ``quality.title_basics_quarantine``; returns the quarantine table."""
        return self._write_validated(with_reason(self.table(RAW, "title_basics"), title_rules()), "title_basics")

    def write_validated_credits(self) -> DataFrame:
        """Distinct raw credits into ``quality.title_principals_valid`` and
        ``quality.title_principals_quarantine``; returns the quarantine table."""
        distinct = dedupe_rows(self.table(RAW, "title_principals"))
        return self._write_validated(with_reason(distinct, credit_rules()), "title_principals")

    def _write_validated(self, checked: DataFrame, name: str) -> DataFrame:
        # Stored first, so the rules (and a distinct before them) run once for both tables.
        valid, bad = split_valid(materialise(checked))
        self.replace_table(valid, QUALITY, f"{name}_valid")
        return self.replace_table(bad, QUALITY, f"{name}_quarantine")

    def upsert_current_ratings(self, history: DataFrame, name: str = CURRENT_RATINGS) -> DataFrame:
        """Merge ratings snapshots into ``clean.<name>`` by title.

        A title without a snapshot has its clean rating as of the base date. Merging
        the same history again changes nothing.
        """
        older, newer = self.slots(CLEAN, name)
        current = ratings_as_of(self.table(CLEAN, "title_ratings"))
        if finished_at(self.spark, self.path(CLEAN, newer)):
            delivered = self.table(CLEAN, newer).where(F.col("loadedAt").isNotNull())
            current = delivered.unionByName(current.join(delivered, "tconst", "left_anti"))
        self._write(upsert_ratings(current, history), CLEAN, older)
        return self.register(CLEAN, name, older)

    def run_full_refresh(self, folder: str, partitions: int | None = None) -> DataFrame:
        """Landed dumps to raw tables, clean tables (refreshed) and published
        views in one application; returns highest_ratings_genres."""
        self.load_directory(folder, partitions=partitions)
        self.build_clean_layer(refresh=True)
        return self.publish()["highest_ratings_genres"]


def publish_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register clean tables and the nine views as temporary views by name."""
    for name, df in clean.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(clean.values())).sparkSession
    views = V.build_views(lambda n: spark.table(n))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in V.VIEW_NAMES}


def view_counts(views: dict[str, DataFrame]) -> DataFrame:
    """view_name and row_count of each view, computed lazily in one plan."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n, df in views.items()],
    )


def export_views_csv(views: dict[str, DataFrame], folder: str, spark: SparkSession) -> DataFrame:
    """Write each view as a folder of CSV files with headers under ``folder``
    (replacing earlier exports) and return the rows read back per view."""
    folder = folder.rstrip("/")
    # Independent writes, submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(views)))) as pool:
        writes = [pool.submit(delimited.write_csv, df, f"{folder}/{name}") for name, df in views.items()]
        for future in writes:
            future.result()
    return view_counts({name: delimited.read_csv(spark, f"{folder}/{name}") for name in views})


def run_sql(spark: SparkSession, statement: str, params: dict | None = None) -> DataFrame:
    """Run one SQL statement with named parameters bound (never spliced into
    the text). Every statement returns a DataFrame; errors raise."""
    return spark.sql(statement, args=params or {})


def write_partitioned_credits(credits: DataFrame, folder: str) -> DataFrame:
    """Write clean credits to ``folder`` partitioned by category (replacing
    earlier writes) and return the rows read back per category."""
    # A folder's name can't tell an empty category from a missing one, so the
    # category is also kept in the rows, and counted there.
    rows = credits.withColumn("category_text", F.col("category")).hint("rebalance", "category")
    rows.write.mode("overwrite").partitionBy("category").parquet(folder)
    back = credits.sparkSession.read.schema(rows.schema).parquet(folder)
    return back.groupBy(F.col("category_text").alias("category")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


# -- jobs of (spark, root) ----------------------------------------------------


def default_location(spark: SparkSession, root: str, what: str) -> str:
    """A folder for ``what`` derived from ``root``, under the session's shared
    work folder, so jobs over different catalogues never share outputs."""
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/marquee/{what}-{tag}"


def build_clean_layer(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """Clean tables for the catalogue under ``root``, whose tables are the raw
    layer; an existing clean table is kept unless ``refresh``."""
    wh = Warehouse(spark, default_location(spark, root, "warehouse"), raw_root=root)
    return wh.build_clean_layer(refresh=refresh)


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine views over the stored clean tables of the catalogue under ``root``. Only a
    clean table that is missing or older than its raw table is written first."""
    wh = Warehouse(spark, default_location(spark, root, "published"), raw_root=root)
    outdated = wh.outdated()
    if outdated:
        wh.build_clean_layer(outdated, refresh=True)
    return wh.publish()


def register_views(spark: SparkSession, root: str) -> DataFrame:
    return view_counts(published(spark, root))


DELTA_DATE = dt.date(2025, 1, 31)


def run_incremental_refresh(spark: SparkSession, root: str, as_of: dt.date = DELTA_DATE) -> DataFrame:
    """The clean tables and views of the catalogue under ``root``, brought to ``as_of`` by
    its daily deltas; what changed in each table since the dump."""
    wh = Warehouse(spark, default_location(spark, root, f"incremental-{as_of}"), raw_root=root)
    outdated = [name for name in wh.outdated() if name in ROW_KEYS]
    if outdated:
        wh.build_clean_layer(outdated, refresh=True)
    return wh.apply_deltas({name: Catalogue(spark, root).raw(f"{name}_delta") for name in ROW_KEYS}, as_of)


TITLE_BY_NAME = "SELECT tconst, primaryTitle, titleType FROM title_basics WHERE primaryTitle = :p"


def parameterized_sql(spark: SparkSession, root: str, p: str = "None") -> DataFrame:
    Catalogue(spark, root).clean("title_basics").createOrReplaceTempView("title_basics")
    return run_sql(spark, TITLE_BY_NAME, {"p": p})


def export_views(spark: SparkSession, root: str) -> DataFrame:
    return export_views_csv(published(spark, root), default_location(spark, root, "export"), spark)


def partitioned_credits(spark: SparkSession, root: str) -> DataFrame:
    credits = Catalogue(spark, root).clean("title_principals")
    return write_partitioned_credits(credits, default_location(spark, root, "credits_by_category"))


def current_ratings_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-ratings table after merging every snapshot under ``root``."""
    wh = Warehouse(spark, default_location(spark, root, "warehouse"), raw_root=root)
    wh.build_clean_layer(["title_ratings"], refresh=True)
    return wh.upsert_current_ratings(Catalogue(spark, root).raw("ratings_history")).drop("loadedAt")


def quarantine_titles(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined raw titles to quality tables; the quarantine."""
    wh = Warehouse(spark, default_location(spark, root, "warehouse"), raw_root=root)
    return wh.write_validated_titles().select("tconst", "reason")


def quarantine_credits(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined distinct raw credits to quality tables; the quarantine."""
    wh = Warehouse(spark, default_location(spark, root, "warehouse"), raw_root=root)
    return wh.write_validated_credits()
