"""The landing directory (drop folder) for incoming source files."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from ledgerloom.runtime.folders import FolderEntry, Folder

# Directory name prefix that Spark uses for files exported with ``partitionBy("file_name")``.
_EXPORT_PREFIX = "file_name="
_CONTROL_COUNT_FILE = "_count"


@dataclass(frozen=True)
class Delivery:
    """A source file: either a single file or a directory of part files concatenated in name order.

    Part files let a sender write a large file in parallel. Each ends on a line boundary, and only the first has
    the header. ``records`` is the sender's optional control count of non-blank records, excluding the header.
    """

    name: str
    parts: tuple[str, ...]
    size: int
    records: int | None = None


class DropFolder:
    """The files in a landing directory, listed once at construction.

    Files must appear atomically: senders write to a name starting with a dot or underscore, then rename it.
    The control count is written first, to ``_<file name>.count`` next to a single file or to ``_count`` in a
    multi-part directory.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._entries = {
            parse_delivery_name(entry.name): entry
            for entry in folder.entries()
            if not _is_hidden(entry)
        }

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def delivery(self, name: str) -> Delivery:
        """Return a file's part paths, size and control count. Raises FileNotFoundError if the file is missing."""
        if name not in self:
            raise FileNotFoundError(f"{name} is not in {self.folder.path}")
        entry = self._entries[name]
        location = self.folder / entry.name
        if not entry.is_folder:
            return Delivery(
                name,
                (location.path,),
                entry.size,
                _read_control_count(self.folder, f"_{name}.count"),
            )
        parts = [part for part in location.entries() if not _is_hidden(part)]
        # Sort by name length first so that part-100000 follows part-99999.
        parts.sort(key=lambda part: (len(part.name), part.name))
        paths = tuple((location / part.name).path for part in parts)
        return Delivery(
            name,
            paths,
            sum(part.size for part in parts),
            _read_control_count(location, _CONTROL_COUNT_FILE),
        )

    def write_control_count(self, name: str, record_count: int) -> None:
        """Write the control count for a multi-part file."""
        (self.folder / self._entries[name].name).write_text(
            _CONTROL_COUNT_FILE, f"{record_count}\n"
        )

    def hand_over(self, names: Iterable[str], target: Folder) -> None:
        """Move the named files to another drop folder, using a single rename per file."""
        for name in names:
            entry = self._entries.pop(name)
            (self.folder / entry.name).move_to(target / entry.name)


def parse_delivery_name(entry_name: str) -> str:
    """Return the source file name for a drop folder entry, decoding Spark partition directory names."""
    return (
        unquote(entry_name.removeprefix(_EXPORT_PREFIX))
        if entry_name.startswith(_EXPORT_PREFIX)
        else entry_name
    )


def _read_control_count(folder: Folder, name: str) -> int | None:
    """Return the control count, or None if there is no control file. A malformed count gives -1, which never matches."""
    if not (folder / name).exists():
        return None
    text = folder.read_text(name).strip()
    return int(text) if text.isdecimal() else -1


def _is_hidden(entry: FolderEntry) -> bool:
    return entry.name.startswith(("_", "."))
