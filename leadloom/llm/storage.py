"""Access cluster storage from within a task, for file formats that Spark does not support."""

import re

from pyarrow.fs import FileSystem


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
