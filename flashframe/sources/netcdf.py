"""Reading variables from files in netCDF classic format (CDF-1 and CDF-2).

A header lists dimensions, attributes and variables; all numbers are big-endian. Variables along the
record dimension are interleaved, one value of each per record, so a variable is read as one strided array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS, VARIABLES, ATTRIBUTES = 10, 11, 12
#: Types by their number in the file: byte, char, short, int, float and double.
TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
#: A record count that was never written: as many records as the file holds.
STREAMED = 0xFFFFFFFF


class UnreadableFile(ValueError):
    """The file is no complete netCDF classic file, or lacks what was asked for; the message says which."""


@dataclass
class Variable:
    dimensions: tuple[str, ...]
    attributes: dict[str, str | np.ndarray]
    values: np.ndarray

    def unpacked(self) -> np.ma.MaskedArray:
        """The values as doubles, by the attributes ``_FillValue, _Unsigned, scale_factor`` and ``add_offset``."""
        raw = self.values
        fill = self.attributes.get("_FillValue")
        missing = np.zeros(raw.shape, bool) if fill is None else (raw == fill) | ((raw != raw) & (fill != fill))
        out = raw.astype(np.float64)
        if raw.dtype.kind == "i" and self.attributes.get("_Unsigned") == "true":
            out = np.where(out < 0, out + 2.0 ** (8 * raw.dtype.itemsize), out)
        if "scale_factor" in self.attributes:
            out = out * float(self.attributes["scale_factor"][0])
        if "add_offset" in self.attributes:
            out = out + float(self.attributes["add_offset"][0])
        return np.ma.array(out, mask=missing)


class _Header:
    """Reads the header's parts in order."""

    def __init__(self, content: bytes) -> None:
        self.content, self.at = content, 4
        self.offset = ">i8" if content[3] == 2 else ">i4"

    def number(self, kind: str = ">u4") -> int:
        return int(self.array(np.dtype(kind), 1)[0])

    def array(self, kind: np.dtype, count: int) -> np.ndarray:
        end = self.at + kind.itemsize * count
        if end > len(self.content):
            raise UnreadableFile("ends within its header")
        out = np.frombuffer(self.content, kind, count, self.at)
        self.at = end + -end % 4
        return out

    def text(self) -> str:
        return self.array(np.dtype("S1"), self.number()).tobytes().decode("utf-8", "replace")

    def entries(self, tag: int) -> range:
        found, count = self.number(), self.number()
        if found != tag and (found or count):
            raise UnreadableFile("has a damaged header")
        return range(count)

    def kind(self) -> np.dtype:
        number = self.number()
        if number not in TYPES:
            raise UnreadableFile("has a damaged header")
        return np.dtype(TYPES[number])

    def attributes(self) -> dict[str, str | np.ndarray]:
        out = {}
        for _ in self.entries(ATTRIBUTES):
            name, kind = self.text(), self.kind()
            value = self.array(kind, self.number())
            out[name] = value.tobytes().decode("utf-8", "replace").rstrip("\0") if kind.kind == "S" else value
        return out


def read_variables(content: bytes) -> dict[str, Variable]:
    """All variables of a file. Raises :class:`UnreadableFile` if it is no netCDF classic file or ends before its last value."""
    if not content:
        raise UnreadableFile("is empty")
    if content[:3] != b"CDF" or content[3:4] not in (b"\1", b"\2"):
        raise UnreadableFile("is not in netCDF classic format")
    head = _Header(content)
    records = head.number()
    dimensions = [(head.text(), head.number()) for _ in head.entries(DIMENSIONS)]
    head.attributes()
    found = []
    for _ in head.entries(VARIABLES):
        name = head.text()
        own = head.array(np.dtype(">u4"), head.number())
        if any(own >= len(dimensions)):
            raise UnreadableFile("has a damaged header")
        attributes, kind = head.attributes(), head.kind()
        head.number()  # the size, which follows from the dimensions
        found.append((name, [dimensions[i] for i in own], attributes, kind, head.number(head.offset)))

    # The record dimension has length 0 and comes first.
    along = [bool(own) and own[0][1] == 0 for _, own, *_ in found]
    sizes = [kind.itemsize * int(np.prod([n for _, n in own[r:]], dtype=np.int64)) for r, (_, own, _, kind, _) in zip(along, found)]
    parts = [size for size, r in zip(sizes, along) if r]
    # Values are padded to four bytes, but for those of a lone variable.
    record = parts[0] if len(parts) == 1 else sum(size + -size % 4 for size in parts)
    if records == STREAMED:
        first = min((begin for (*_, begin), r in zip(found, along) if r), default=0)
        records = max(0, len(content) - first) // record if record else 0

    out = {}
    for (name, own, attributes, kind, begin), size, r in zip(found, sizes, along):
        shape = [records if r and i == 0 else n for i, (_, n) in enumerate(own)]
        last = begin + (record * (records - 1) if r else 0) + size
        if np.prod(shape, dtype=np.int64) and not 0 <= begin <= last <= len(content):
            raise UnreadableFile("ends before its last value")
        if np.prod(shape, dtype=np.int64):
            inner = [kind.itemsize * int(np.prod(shape[i + 1 :], dtype=np.int64)) for i in range(len(shape))]
            values = np.ndarray(shape, kind, content, begin, [record, *inner[1:]] if r else inner)
        else:
            values = np.empty(shape, kind)
        out[name] = Variable(tuple(n for n, _ in own), attributes, values)
    return out
