"""Local, HDFS and object store access for tasks that list, write or range-read files."""

import os
import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI or local path to a PyArrow file system and the path within it."""
    if ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), "/:@"))
