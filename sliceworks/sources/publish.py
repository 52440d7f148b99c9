"""Publish exports atomically, so readers never see a partial release or a mix of two."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, lit

from sliceworks import folders
from sliceworks.functions.uris import basename_matches
from sliceworks.sources.files import copy_objects, list_files, require_verified


class PublishError(OSError):
    """A published file is missing, could not be verified, or differs from its source."""


def publish(spark: SparkSession, export_path: str, destination: str) -> str:
    """Upload an export's files as a new release, and mark it as current once every file is verified.

    Returns the release directory. Previous releases and per-file copy receipts are retained.
    """
    export_path = folders.qualify_path(spark, export_path)
    destination = folders.qualify_path(spark, destination)
    if not folders.exists(spark, export_path):
        raise PublishError(f"{export_path} is missing")
    release_id = uuid.uuid4().hex
    folders.make_dirs(spark, f"{destination}/{release_id}")
    part_files_df = list_files(spark, export_path).filter(
        basename_matches("relative_path", "part-*")
    )
    manifest_df = part_files_df.select(
        concat(lit(f"{export_path}/"), "relative_path").alias("src"),
        concat(lit(f"{destination}/{release_id}/"), "relative_path").alias("dest"),
    )
    require_verified(
        copy_objects(
            manifest_df, f"{destination}/_receipts/{release_id}", overwrite=True
        ),
        PublishError,
    )
    # The commit marker encodes all its metadata in the file name, so it cannot be partially written.
    sequence_no = len(folders.list_dir(spark, f"{destination}/_releases"))
    folders.write_text_file(
        spark, f"{destination}/_releases/{sequence_no:09}-{release_id}"
    )
    return get_current_release(spark, destination)


def get_current_release(spark: SparkSession, destination: str) -> str:
    """Return the directory of the latest committed release."""
    markers = folders.list_dir(spark, f"{destination}/_releases")
    if not markers:
        raise FileNotFoundError(f"nothing has been published to {destination}")
    return f"{destination}/{max(markers).partition('-')[2]}"
