"""Access shared storage from executor tasks, where the Hadoop FileSystem API is unavailable."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

from tickloom.execution import register_module_by_value

register_module_by_value(__name__)


def task_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
