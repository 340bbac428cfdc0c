"""Replace a directory at a fixed path by staging and renaming."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pharmalake.storage.folders import resolve_hadoop_path

# Spark readers ignore directories whose names start with an underscore.
INCOMING, REPLACED = "_incoming", "_replaced"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces `path` when the block exits successfully.

    Until then readers see the old data, which is backed up to `_replaced` rather than deleted. The swap takes two
    renames, so its cost depends on the file system: instant on HDFS, a copy on object stores.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    unique_name = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/{INCOMING}-{unique_name}"
    backup_path = f"{parent}/{REPLACED}/{unique_name}"
    yield staging_path

    file_system, target = resolve_hadoop_path(spark, path)
    staging = resolve_hadoop_path(spark, staging_path)[1]
    backup = resolve_hadoop_path(spark, backup_path)[1]
    target_existed = file_system.exists(target)
    if target_existed and not (
        file_system.mkdirs(backup.getParent()) and file_system.rename(target, backup)
    ):
        raise OSError(f"the copy at {path} could not be set aside")
    if not file_system.rename(staging, target):
        if target_existed:
            file_system.rename(backup, target)
        raise OSError(f"the new copy could not be moved to {path}")
