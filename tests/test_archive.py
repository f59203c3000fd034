"""Tests for restoring files from archived lines."""

from unittest.mock import Mock

import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from tickloom.sources import archive


def test_write_files_creates_each_directory_once_per_task(tmp_path, monkeypatch):
    file_system = Mock(wraps=LocalFileSystem())
    monkeypatch.setattr(
        archive, "task_file_system", lambda folder: (file_system, folder)
    )
    file_names = [f"{index}.json" for index in range(20)]
    batch = pa.record_batch(
        {"file_name": file_names, "piece": [0, 1] * 10, "text": file_names}
    )
    list(archive._write_files(str(tmp_path), iter([batch])))
    assert file_system.create_dir.call_count == 2
    assert {path.read_text() for path in tmp_path.glob("*.json")} == set(
        file_names[::2]
    )
    assert {path.read_text() for path in tmp_path.glob("piece-1/*.json")} == set(
        file_names[1::2]
    )
