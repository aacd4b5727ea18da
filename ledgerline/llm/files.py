"""Binary files in any store that pyarrow can reach, from inside Spark tasks."""

from __future__ import annotations

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create_file(folder: str, name: str) -> tuple[str, NativeFile]:
    """A new file in ``folder``, which is made if it is missing: its path and an open stream."""
    system, place = FileSystem.from_uri(folder)
    system.create_dir(place, recursive=True)
    return f"{folder}/{name}", system.open_output_stream(f"{place}/{name}")


def read_part(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start``, or fewer at its end."""
    system, place = FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        return file.read_at(size, start)
