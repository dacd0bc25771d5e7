"""Access the cluster's shared storage from Python tasks, which use Arrow rather than Hadoop."""

import re

import pyarrow as pa
from pyarrow import fs


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within that filesystem."""
    local_path = re.sub(r"^file:/*", "/", path)
    if not re.match(r"\w+:/", local_path):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def arrow_reaches(path: str) -> bool:
    """Return whether Arrow supports the path's filesystem, such as a mounted disk, HDFS or S3."""
    try:
        resolve_arrow_path(path)
    except (OSError, pa.ArrowException):
        return False
    return True
