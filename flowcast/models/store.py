"""Model store: the trees of every site and fold as Parquet, plus a versioned manifest.

Layout under the store root::

    models/v=<version>/site=<site>/fold=<k>/   one row: the trees and what was learned on the way
    tables/<name>/v=<version>/site=<site>/     reports on those models
    manifest/v=<version>/                      one row per site and fold

The current manifest is the one with the highest version.  It is written last and by a single job,
so a stop in between leaves the previous version current.  ``remove_old_models`` removes what neither
the current models nor those they replaced need; it only touches versions written by the same process.
"""

from __future__ import annotations

import re
import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.session import list_folders, path_exists, read_partitioned, remove_folder

MANIFEST = "site string, fold int, n_train bigint, n_validation bigint, best_iteration int, path string, features array<string>"
MANIFEST_COLUMNS = [c.split()[0] for c in MANIFEST.split(", ")]
TREES = "start double, split_features array<array<int>>, cuts array<array<double>>, leaves array<array<double>>"
MODEL = f"site string, fold int, n_train bigint, n_validation bigint, {TREES}, curve array<double>, importance array<double>"


#: Versions written by this process, by store.
_WRITTEN: dict[str, set[int]] = {}


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written = _WRITTEN.setdefault(self.root, set())

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @staticmethod
    def new_version() -> int:
        return int(time.time() * 1000)

    def current_version(self) -> int | None:
        """The newest manifest version, or None if there is none yet; a manifest that can't be read is an error."""
        if not path_exists(self.spark, f"{self.root}/manifest"):
            return None
        return self._manifests().agg(F.max("v")).first()[0]

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(f"{MANIFEST}, v bigint").parquet(f"{self.root}/manifest")

    def manifest(self) -> DataFrame:
        """The current manifest, one row per (site, fold)."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no model manifest under {self.root}")
        return self._manifests().filter(F.col("v") == version).select(*MANIFEST_COLUMNS)

    def save_models(self, fitted: DataFrame, version: int) -> None:
        self._written.add(version)
        fitted.write.partitionBy("site", "fold").parquet(f"{self.root}/models/v={version}")

    def saved_models(self, version: int) -> DataFrame:
        return self.spark.read.schema(MODEL).parquet(f"{self.root}/models/v={version}")

    def models(self) -> DataFrame:
        """The trees of the current manifest, one row per site and fold; folders of other models are not read."""
        return self._read_models([r["path"] for r in self.manifest().select("path").collect()])

    def _read_models(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{MODEL}, v bigint")
        if not paths:
            return self.spark.createDataFrame([], MODEL)
        return reader.option("basePath", f"{self.root}/models").parquet(*paths).drop("v")

    def versions(self) -> DataFrame:
        """``site, v, version``: each site's models in use ('current') and those that they replaced ('previous')."""
        version = F.regexp_extract("path", r"/v=(\d+)/", 1).cast("long")
        published = self._manifests().select("site", version.alias("v")).distinct()
        place = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("v")))
        named = F.when(place == 1, "current").when(place == 2, "previous").alias("version")
        return published.select("site", "v", named).where("version IS NOT NULL")

    def _folders(self) -> list[tuple[str, int, int, str]]:
        """Site, version, fold and path of every model found in storage, whether a manifest names it or not."""
        paths = list_folders(self.spark, f"{self.root}/models/v=*/site=*/fold=*")
        parts = [re.search(r"/v=(\d+)/site=([^/]*)/fold=(\d+)$", path).groups() for path in paths]
        return [(unquote(site), int(v), int(fold), path) for (v, site, fold), path in zip(parts, paths)]

    def remove_old_models(self) -> DataFrame:
        """Removes models that are neither in use nor what those in use replaced, also those of a fit that stopped half-way.

        No training may run meanwhile; forecasts may.  Versions that other processes wrote stay.  A
        second call removes nothing.  Returns the models left: ``site, version, fold``.
        """
        named = {(r["site"], r["v"]): r["version"] for r in self.versions().collect()}
        left = []
        for site, v, fold, path in self._folders():
            if (site, v) not in named and v in self._written:
                remove_folder(self.spark, path)
            else:
                left.append((site, named.get((site, v)), fold))
        return self.spark.createDataFrame(left, "site string, version string, fold int")

    def save_table(self, name: str, rows: DataFrame, version: int) -> None:
        rows.withColumn("v", F.lit(version).cast("long")).write.mode("append").partitionBy("v", "site").parquet(self.table_path(name))

    def table(self, name: str) -> DataFrame:
        """Rows of a report on the models of the current manifest (per site, its latest fit)."""
        return self._of_current(read_partitioned(self.spark, self.table_path(name)))

    def newest_table(self, name: str) -> DataFrame:
        """Each site's latest rows of a report that isn't about the models in use."""
        rows = read_partitioned(self.spark, self.table_path(name))
        return rows.join(rows.groupBy("site").agg(F.max("v").alias("v")), ["site", "v"]).drop("v")

    def metrics_of(self, version: str) -> DataFrame:
        """Fold metrics of each site's 'current' or 'previous' models."""
        named = self.versions().where(F.col("version") == version).select("site", "v")
        return read_partitioned(self.spark, self.table_path("metrics")).join(named, ["site", "v"]).drop("v")

    def _of_current(self, rows: DataFrame) -> DataFrame:
        version = F.regexp_extract("path", r"/v=(\d+)/", 1).cast("long").alias("v")
        return rows.join(self.manifest().select("site", version).distinct(), ["site", "v"]).drop("v")

    def publish(self, rows: DataFrame, version: int) -> None:
        """Writes a complete manifest version; it becomes current when the write commits."""
        rows.select(*MANIFEST_COLUMNS).write.parquet(f"{self.root}/manifest/v={version}")
