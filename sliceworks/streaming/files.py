"""Incremental file ingestion from landing directories."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sliceworks import folders
from sliceworks.parallel import get_default_parallelism
from sliceworks.streaming import run_until_idle

FILES_PER_BATCH = 10_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str,
    glob: str = "*",
    **options: str,
) -> DataFrame:
    """Stream the rows of new files in a directory, adding a ``file_name`` column. Each file is read once.

    The source tracks every file name in the directory, so point it at a single day of a :class:`LandingZone`.

    By default Spark launches one listing task per new file. Unless the session already configures the
    listing parallelism, it is set to the default parallelism so that listing runs in a single wave of tasks.
    """
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        spark.conf.get(
            _LISTING_PARALLELISM_SETTING, str(get_default_parallelism(spark))
        ),
    )
    folders.make_dirs(spark, path)
    # By default Spark stops tracking files after a week and skips any with an older modification time.
    options = {
        "pathGlobFilter": glob,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": FILES_PER_BATCH,
        **options,
    }
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return reader.load(path).select("_metadata.file_name", "*")


class LandingZone:
    """A landing zone in which each ``<path>/<YYYY-MM-DD>/`` directory is a stream with its own checkpoint.

    Only one day's file names are held in memory at a time, and late files are still ingested. A marker file in
    ``markers_path`` records each directory's file count at its last ingestion; it is skipped until that changes.
    """

    def __init__(self, spark: SparkSession, path: str, markers_path: str):
        self._spark = spark
        self._path = path
        self._receipts = markers_path

    def folder(self, day: date) -> str:
        """Return the landing directory for a day."""
        return f"{self._path}/{day}"

    def take_in(
        self, create_writer: Callable[[date], DataStreamWriter], since: date = date.min
    ) -> None:
        """Ingest new files for each day on or after ``since``, running that day's stream until it is idle."""
        for day in sorted(
            map(date.fromisoformat, folders.list_dir(self._spark, self._path))
        ):
            if day < since:
                continue
            marker_path = f"{self._receipts}/{day}"
            n_files = folders.count_entries(self._spark, self.folder(day), "[^_.]*")
            if folders.read_text_file(self._spark, marker_path) != str(n_files):
                run_until_idle(create_writer(day))
                folders.write_text_file(self._spark, marker_path, str(n_files))
