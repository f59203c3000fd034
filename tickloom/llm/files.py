"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tickloom.sources import folders
from tickloom.sources.task_files import task_file_system


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a job's output directory and return its qualified path. Raise if it is not empty."""
    if folders.list_children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    folders.create(spark, path)
    return folders.qualify_path(spark, path)


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = task_file_system(path)
    return file_system.open_input_file(fs_path)


def open_memory_mapped(path: str) -> pa.NativeFile:
    """Memory-map a file, falling back to random-access reads on non-local file systems."""
    file_system, fs_path = task_file_system(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(file_system, fs.LocalFileSystem)
        else open_random_access(path)
    )


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, fs_path = task_file_system(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
