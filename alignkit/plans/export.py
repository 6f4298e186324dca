"""CSV downloads: the raw data of each country, and the pivot with totals.

The rows of a download are written as CSV text by many tasks, partitioned by country (one
country may hold a large share of all rows).  Then one task per country copies the bytes of
its parts, after a header, into the file that users get.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote as unescaped

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit import schemas
from alignkit.operators import combine, export, pivot
from alignkit.session import new_output_dir
from alignkit.sources.tables import Inputs, file_system, filesystem, is_missing

DEFAULT_RUN_TIME = dt.datetime(2027, 1, 1, 12, 0, 0)
CSV_WRITE = {"header": "false", "nullValue": "NA", "quoteAll": "true", "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "nullValue": "NA", "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
NO_DATA_FILE = "no_data.txt"


def raw_file_name(run_time: dt.datetime, ou: str) -> str:
    return f"{run_time.strftime('%Y%m%d_%H%M%S')}_{ou}_raw_data.csv"


def pivot_file_name(ou: str) -> str:
    return f"{ou} _pivot_data.csv"


def _countries(staged: DataFrame) -> list[str]:
    """Country names present in a staged table (a bounded list)."""
    return [r["ou"] for r in staged.select("ou").distinct().collect()]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    system, where = file_system(spark, path)
    with closing(system.create(where)) as stream:
        stream.write(bytearray(text.encode()))


def _write_each(jobs, threads: int = 4) -> None:
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def export_rows(spark: SparkSession, data_dir: str, indicators: Sequence[str] | None = None,
                periods: Sequence[int] | None = None) -> DataFrame:
    """Rows of the raw-data download, of all or of the selected indicators and years."""
    return export.export_rows(combine.site_facts(Inputs(spark, data_dir)), indicators, periods)


def join_files(spark: SparkSession, files: dict[str, list[str]], header: str) -> None:
    """Write each target (a key) as ``header`` and the bytes of its parts, one task per target."""
    def copy(batches):
        for batch in batches:
            for target, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = filesystem(target)
                own = f"{path}.{uuid.uuid4().hex}"  # another attempt of the task may write too
                with system.open_output_stream(own, compression=None) as out:
                    out.write(header.encode())
                    for part in parts:
                        with filesystem(part)[0].open_input_stream(filesystem(part)[1], compression=None) as source:
                            while data := source.read(1 << 20):
                                out.write(data)
                system.move(own, path)
            yield batch.slice(0, 0)

    rows = spark.createDataFrame(list(files.items()), "target string, parts array<string>")
    rows.repartition(max(1, len(files)), "target").mapInArrow(copy, rows.schema).count()


def write_raw_export(rows: DataFrame, out_dir: str,
                     run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write one CSV file per country of ``rows``; ``no_data.txt`` when there are none.
    Returns (ou, file_name, n_rows)."""
    spark = rows.sparkSession
    stage = f"{out_dir}/_staged"
    rows.select(*export.EXPORT_COLUMNS).write.partitionBy("ou").parquet(stage)
    staged = spark.read.schema(schemas.struct(schemas.EXPORT_ROWS)).parquet(stage)
    names = _countries(staged)
    if not names:
        _write_text(spark, f"{out_dir}/{NO_DATA_FILE}", "The selection holds no rows.\n")
        return spark.createDataFrame([], "ou string, file_name string, n_rows bigint")
    (staged.select(F.col("ou").alias("_country"), *export.EXPORT_COLUMNS)
     .write.partitionBy("_country").options(**CSV_WRITE).csv(f"{out_dir}/_parts"))
    system, folders = file_system(spark, f"{out_dir}/_parts/_country=*")
    parts = {}
    for folder in system.globStatus(folders):
        ou = unescaped(folder.getPath().getName().split("=", 1)[1])
        parts[f"{out_dir}/{raw_file_name(run_time, ou)}"] = sorted(
            f.getPath().toString() for f in system.listStatus(folder.getPath()))
    join_files(spark, parts, ",".join(f'"{c}"' for c in export.EXPORT_COLUMNS) + "\n")
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    return (staged.groupBy("ou").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("ou", F.concat(F.lit(stamp + "_"), F.col("ou"), F.lit("_raw_data.csv"))
                    .alias("file_name"), "n_rows"))


def raw_export_csv(spark: SparkSession, data_dir: str,
                   run_time: dt.datetime = DEFAULT_RUN_TIME,
                   indicators: Sequence[str] | None = None,
                   periods: Sequence[int] | None = None) -> DataFrame:
    """Raw-data download of every country, one CSV per country."""
    return write_raw_export(export_rows(spark, data_dir, indicators, periods),
                            new_output_dir(spark, "raw-export"), run_time)


def read_raw_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all raw-data CSV files of an export folder with the declared schema; an
    export without rows reads as an empty table."""
    schema = schemas.struct(schemas.EXPORT_ROWS)
    try:
        return spark.read.schema(schema).options(**CSV_READ).csv(f"{out_dir}/*_raw_data.csv")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def export_roundtrip(spark: SparkSession, data_dir: str,
                     run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write the raw-data download, then read every file back."""
    out_dir = new_output_dir(spark, "raw-export")
    write_raw_export(export_rows(spark, data_dir), out_dir, run_time)
    return read_raw_export(spark, out_dir)


def write_pivot_export(totals: DataFrame, out_dir: str) -> DataFrame:
    """One pivot CSV per country (header: indicator, years, Totals).  A country's
    file has at most indicators + 2 lines, so it is written by one task in order."""
    spark = totals.sparkSession
    stage = f"{out_dir}/_staged"
    lines = export.pivot_lines(totals)
    lines.write.partitionBy("ou").parquet(stage)
    staged = spark.read.schema(lines.schema).parquet(stage)
    names = _countries(staged)
    columns = [c for c in staged.columns if c not in ("ou", "line")]

    def write(ou: str):
        """Spark writes a folder; its only part file becomes the download."""
        def run() -> None:
            name = pivot_file_name(ou)
            (staged.filter(F.col("ou") == ou).repartition(1).sortWithinPartitions("line")
             .select(*columns).write.option("header", "true").option("nullValue", "")
             .csv(f"{out_dir}/_parts/{name}"))
            system, parts = file_system(spark, f"{out_dir}/_parts/{name}/part-*.csv")
            _, target = file_system(spark, f"{out_dir}/{name}")
            (part,) = system.globStatus(parts)
            system.rename(part.getPath(), target)
        return run
    _write_each([write(ou) for ou in names])
    return (staged.groupBy("ou").agg((F.count(F.lit(1)) + 1).alias("n_lines"))
            .select("ou", F.concat(F.col("ou"), F.lit(" _pivot_data.csv")).alias("file_name"),
                    "n_lines"))


def pivot_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot with totals of every country, one CSV per country."""
    totals = pivot.pivot_totals(combine.combined_data(Inputs(spark, data_dir)))
    return write_pivot_export(totals, new_output_dir(spark, "pivot-export"))
