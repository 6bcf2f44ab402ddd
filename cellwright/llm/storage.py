"""Binary files in the folder that all executors share."""

from __future__ import annotations

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it for a plain path or any URI that pyarrow knows."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_file(path: str, parts: list[bytes]) -> int:
    """Write a new file from its parts and return its size."""
    store, inner = open_store(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        for part in parts:
            out.write(part)
    return sum(map(len, parts))


def read_range(path: str, offset: int = 0, length: int | None = None) -> bytes:
    """The bytes of a file from ``offset`` on, to its end unless ``length`` is given."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        return file.read_at(file.size() - offset if length is None else length, offset)
