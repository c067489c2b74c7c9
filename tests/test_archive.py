"""Granule files in netCDF classic format, written here byte by byte, and their loading."""

import datetime as dt
import struct

import numpy as np
import pytest

from flashframe.plans import archive
from flashframe.sources.netcdf import UnreadableFile, read_variables

KINDS = {"i1": 1, "S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}
UTC = dt.timezone.utc


def netcdf(variables, records, version=1, streamed=False):
    """A file with the record dimension ``number_of_flashes`` and one fixed of length 2, ``pair``.
    ``variables`` maps names to dimensions, type, attributes and values."""
    number = lambda n: struct.pack(">I", n)
    padded = lambda b: b + b"\0" * (-len(b) % 4)
    text = lambda s: number(len(s)) + padded(s.encode())

    def attribute(name, value):
        if isinstance(value, str):
            return text(name) + number(2) + text(value)
        return text(name) + number(KINDS[value.dtype.str[1:]]) + number(1) + padded(value.astype(value.dtype.newbyteorder(">")).tobytes())

    names = ["number_of_flashes", "pair"]
    size = lambda v: v[1] and np.dtype(v[1]).itemsize * (2 if "pair" in v[0] else 1)
    recorded = [v for v in variables.values() if "number_of_flashes" in v[0]]
    step = size(recorded[0]) if len(recorded) == 1 else sum(size(v) + -size(v) % 4 for v in recorded)

    def header(begins):
        out = b"CDF" + bytes([version]) + number(0xFFFFFFFF if streamed else records)
        out += number(10) + number(2) + text(names[0]) + number(0) + text(names[1]) + number(2) + number(0) * 2
        out += number(11) + number(len(variables))
        for (name, v), begin in zip(variables.items(), begins):
            out += text(name) + number(len(v[0])) + b"".join(number(names.index(d)) for d in v[0])
            out += (number(12) if v[2] else number(0)) + number(len(v[2])) + b"".join(attribute(*a) for a in v[2].items())
            out += number(KINDS[v[1]]) + number(size(v)) + struct.pack(">q" if version == 2 else ">i", begin)
        return out

    at, begins = len(header([0] * len(variables))), []
    for fixed in (True, False):
        for name, v in variables.items():
            if ("number_of_flashes" not in v[0]) == fixed:
                begins.append((name, at))
                at += size(v) + (0 if len(recorded) == 1 and not fixed else -size(v) % 4)
    begins = dict(begins)
    start = min((begins[n] for n, v in variables.items() if v in recorded), default=at)
    body = bytearray(header([begins[n] for n in variables]).ljust(start + step * records, b"\0"))
    for name, (dims, kind, _, values) in variables.items():
        if "number_of_flashes" in dims and not records:
            continue
        rows = np.asarray(values).reshape(records if "number_of_flashes" in dims else 1, -1)
        for i, row in enumerate(rows):
            raw = row.astype(">" + kind if kind != "S1" else kind).tobytes()
            body[begins[name] + i * step : begins[name] + i * step + len(raw)] = raw
    return bytes(body)


ALONG = ("number_of_flashes",)


def granule(lat=(1.5, -999, 3.5), **changes):
    """A made-up granule: of three flashes, the second has no latitude and the third no energy."""
    n = len(lat)
    fill, real = np.array(-1, "i2"), lambda x: np.array(x, "f8")
    parts = {
        "product_time": ((), "f8", {}, [7]),
        "flash_quality_flag": (ALONG, "i1", {}, range(n)),
        "flash_lat": (ALONG, "f4", {"_FillValue": np.array(-999, "f4")}, lat),
        "flash_lon": (ALONG, "f4", {}, [-90.25, 10, 20][:n]),
        "flash_energy": (ALONG, "i2", {"_FillValue": fill, "_Unsigned": "true", "scale_factor": real(0.5)}, [-2, 4, -1][:n]),
        "flash_time_offset_of_first_event": (
            ALONG,
            "i2",
            {"units": "seconds since 2024-06-07 20:00:00.5", "scale_factor": real(0.25), "add_offset": real(-5)},
            [0, 22, 40][:n],
        ),
    }
    return {name: v for name, v in (parts | changes).items() if v}


@pytest.mark.parametrize("version,streamed", [(1, False), (2, True)])
def test_all_kinds_of_variables(version, streamed):
    found = read_variables(netcdf(granule(pairs=((*ALONG, "pair"), "i2", {}, range(6))), 3, version, streamed))
    assert found["product_time"].values == 7 and found["pairs"].values.tolist() == [[0, 1], [2, 3], [4, 5]]
    assert found["flash_lat"].unpacked().tolist() == [1.5, None, 3.5]
    assert found["flash_energy"].unpacked().tolist() == [32767, 2, None]
    assert found["flash_energy"].attributes["_Unsigned"] == "true"


def test_values_of_a_lone_variable_are_not_padded():
    assert read_variables(netcdf({"x": (ALONG, "i1", {}, range(5))}, 5))["x"].values.tolist() == [0, 1, 2, 3, 4]


def test_no_part_of_a_file_passes_for_the_whole():
    content = netcdf(granule(), 3)
    unpadded = len(content) - 2  # the last value is a short
    for end in range(unpadded):
        with pytest.raises(UnreadableFile):
            read_variables(content[:end])
    assert read_variables(content[:unpadded])


def test_loading_again_replaces_a_file(spark, scratch_dir):
    table = f"{scratch_dir}/archive"
    files = {
        "a.nc": netcdf(granule(), 3),
        "b.nc": netcdf(granule(lat=()), 0),
        "c.nc": netcdf(granule(flash_energy=None), 3),
        "d.nc": b"<?xml version='1.0'?><Error/>",
        "e.nc": b"",
        "f.nc": netcdf(granule(), 3)[:-9],
        "g.nc": netcdf(granule(flash_lon=((), "f4", {}, [1])), 3),
    }
    load = lambda some: archive.load_granule_files(spark.createDataFrame(list(some.items()), "file_name string, content binary"), table)
    assert archive.loaded_flashes(spark, table).count() == 0
    assert load(files) == 1
    at = lambda *t: dt.datetime(2024, 6, 7, *t, tzinfo=UTC).timestamp()
    rows = sorted(archive.loaded_flashes(spark, table).collect())
    assert [(r.source_file, r.flash_idx, r.ts_date.timestamp(), r.lon, r.lat, r.energy) for r in rows] == [
        ("a.nc", 0, at(19, 59, 55, 500000), -90.25, 1.5, 32767),
        ("a.nc", 1, at(20, 0, 1), 10, None, 2),
        ("a.nc", 2, at(20, 0, 5, 500000), 20, 3.5, None),
    ]
    assert dict(archive.rejected_files(spark, table).collect()) == {
        "c.nc": "lacks flash_energy",
        "d.nc": "is not in netCDF classic format",
        "e.nc": "is empty",
        "f.nc": "ends before its last value",
        "g.nc": "has no number per flash in flash_lon",
    }
    assert load({"a.nc": netcdf(granule(lat=(8,)), 1), "e.nc": netcdf(granule(), 3)}) == 2
    counts = archive.loaded_flashes(spark, table).groupBy("source_file").count().collect()
    assert dict(counts) == {"a.nc": 1, "e.nc": 3} and archive.rejected_files(spark, table).count() == 4
