"""Read the raw input tables with their declared schemas.

``Inputs`` is the bundle a fetch works on: one lazy DataFrame per table.  Reading
is lazy; Catalyst prunes the columns and pushes filters (for example a country
list on ``indicator_values.ou_uid``) into each Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from alignkit import schemas


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path doesn't exist."""
    return error.getCondition() == "PATH_NOT_FOUND"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of a path."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path of a URI as Spark writes it, for use inside tasks."""
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    ddl = schemas.INPUTS[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(schemas.struct(ddl)).format(fmt).load(path)


@dataclass
class Inputs:
    """Lazy handles on every raw input of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)
    overrides: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        """A copy of the bundle where ``name`` is replaced by ``df``."""
        merged = dict(self.overrides)
        merged[name] = df
        return Inputs(self.spark, self.data_dir, overrides=merged)

    def table_if_present(self, name: str) -> DataFrame | None:
        """The table, or None when the data folder has none of that name."""
        try:
            return self.table(name)
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise

    # Named accessors keep call sites readable.
    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def org_units(self) -> DataFrame:
        return self.table("org_units")

    @property
    def data_elements(self) -> DataFrame:
        return self.table("data_elements")

    @property
    def category_combos(self) -> DataFrame:
        return self.table("category_combos")

    @property
    def periods(self) -> DataFrame:
        return self.table("periods")

    @property
    def import_history(self) -> DataFrame:
        return self.table("import_history")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def facilities(self) -> DataFrame:
        return self.table("facilities")

    @property
    def site_attributes(self) -> DataFrame:
        return self.table("site_attributes")

    @property
    def site_attribute_changes(self) -> DataFrame:
        return self.table("site_attribute_changes")

    @property
    def indicator_values(self) -> DataFrame:
        return self.table("indicator_values")

    @property
    def emr_values(self) -> DataFrame:
        return self.table("emr_values")
