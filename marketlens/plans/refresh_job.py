"""From raw CSV exports to stored reports: import, preparation and reports as one job.

1. Import the eight exports as typed tables. A value that doesn't fit its column's type fails the job.
2. Check the key rules and write the prepared tables. A violated primary or unique rule stops the job before that.
3. Run the business reports on the stored tables and write their results.

The imported tables lie in passing storage. Prepared tables and reports of one run share a version of the output folder,
which takes the place of earlier output in one step once all of it is complete. A run that fails publishes nothing, so
readers keep the earlier output, and the job is started again as if it had never run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.profile import profile_columns
from marketlens.plans.prepare_job import write_prepared
from marketlens.plans.report_job import write_reports
from marketlens.session import passing_folder
from marketlens.sources import schemas
from marketlens.sources.tables import Tables, load_csv, materialize, new_version, publish


def write_imported(spark: SparkSession, exports_root: str, folder: str, parallelism: int = 4, **csv) -> dict[str, DataFrame]:
    """Import ``exports_root/<table>.csv``, a file or a folder of files, into ``folder/<table>.parquet`` for each raw table.

    ``csv`` goes to ``load_csv``. Returns the stored tables by name."""
    def store(table: str) -> DataFrame:
        return materialize(load_csv(spark, f"{exports_root.rstrip('/')}/{table}.csv", table, **csv), f"{folder}/{table}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(schemas.RAW_TABLES, pool.map(store, schemas.RAW_TABLES)))


def import_csv_exports(spark: SparkSession, exports_root: str, output_root: str, **csv) -> DataFrame:
    """Import the eight raw exports as a new version under ``output_root`` and profile every column of the typed tables."""
    out = new_version(output_root)
    imported = write_imported(spark, exports_root, out, **csv)
    publish(spark, out)
    return profile_columns(imported)


def refresh_marketplace(spark: SparkSession, exports_root: str, output_root: str, **csv) -> DataFrame:
    """Run the whole job from the exports into a new version under ``output_root``, with the folders ``prepared`` and
    ``reports``. Returns ``stage``, ``name`` and ``row_count`` for each stored table and report."""
    out = new_version(output_root)
    with passing_folder(spark, "imported") as folder:
        write_imported(spark, exports_root, folder, **csv)
        raw = Tables(spark, folder)
        prepared = write_prepared(raw, f"{out}/prepared")
        reports = write_reports(Tables.stored(spark, f"{out}/prepared", raw), f"{out}/reports")
    publish(spark, out)
    return (prepared.select(F.lit("prepared").alias("stage"), F.col("table_name").alias("name"), "row_count")
            .union(reports.select(F.lit("report"), "report", "row_count")))
