"""Granule listing, hour grids, decoding and status on hand-built payloads."""

import datetime as dt


from flashframe.sources import granules as G

PAYLOAD = (
    "source_file string, platform string, time_units string, time_scale double, time_add_offset double, "
    "time_raw array<short>, lat array<float>, lon array<float>, energy_scale double, energy_add_offset double, "
    "energy_raw array<short>, fill_value short, packed_unsigned boolean"
)


def payloads(spark):
    u = "seconds since 2024-06-09 21:00:00.000"
    rows = [
        ("a.nc", "P0", u, 1.0, -1.0, [0, 2, -1], [1.5, None, 3.0], [-90.0, -91.0, -92.0], 1e-15, 0.0, [1, -2, -1], -1, True),
        ("empty.nc", "P0", u, 1.0, 0.0, [], [], [], 1e-15, 0.0, [], -1, True),
        ("short.nc", "P0", u, 1.0, 0.0, [1, 2], [1.0, 2.0], [3.0, 4.0], 1e-15, 0.0, [1], -1, True),
        ("broken.nc", "P0", u, 1.0, 0.0, None, None, None, 1e-15, 0.0, None, -1, True),
    ]
    return spark.createDataFrame(rows, PAYLOAD)


def test_hour_grid_over_year_end_with_hours_3_and_13(spark):
    grid = G.hour_grid(spark, dt.date(2024, 12, 31), dt.date(2025, 1, 1), [3, 13], "P").collect()
    assert sorted(r.prefix for r in grid) == ["P/2024/366/03/", "P/2024/366/13/", "P/2025/001/03/", "P/2025/001/13/"]


def test_manifest_matches_prefixes_exactly_once(spark):
    listing = spark.createDataFrame(
        [("P/2024/161/21/a.nc", 10), ("P/2024/161/21/a.nc.md5", 1), ("P/2024/161/22/b.nc", 0), ("p/2024/161/21/c.nc", 3)],
        "object_key string, size_bytes long",
    )
    got = G.manifest(listing, ["P/2024/161/21/", "P/2024/161/21/", "P/2024/161/23/"]).collect()
    assert sorted(r.path for r in got) == ["P/2024/161/21/a.nc", "P/2024/161/21/a.nc.md5"]


def test_scan_keeps_fetched_netcdf_only(spark):
    listing = spark.createDataFrame(
        [("P/2024/161/21/a.nc", 10), ("P/2024/161/21/gone.nc", 5), ("P/2024/161/21/a.nc.part-1", 1), ("P/2024/161/21/empty.nc", 0)],
        "object_key string, size_bytes long",
    )
    got = {r.file_name: r.nonempty for r in G.scan(listing, payloads(spark), ["P/2024/161/21/"]).collect()}
    assert got == {"a.nc": True, "empty.nc": False}


def test_flatten_decodes_and_rejects_inconsistent(spark):
    rows = G.flatten(payloads(spark)).orderBy("flash_idx").collect()
    assert [r.source_file for r in rows] == ["a.nc"] * 3
    assert rows[0].energy == 1e-15 and rows[1].energy == 65534e-15 and rows[2].energy is None
    assert rows[1].lat is None and rows[2].ts_date is None
    assert rows[0].lat == 1.5


def test_status(spark):
    got = {r.source_file: (r.status, r.flashes, r.time_fill, r.energy_fill, r.masked_lat) for r in G.status(payloads(spark)).collect()}
    assert got == {
        "a.nc": ("ok", 3, 1, 1, 1),
        "empty.nc": ("empty", 0, 0, 0, 0),
        "short.nc": ("inconsistent", None, 0, 0, 0),
        "broken.nc": ("unreadable", None, None, None, None),
    }


def test_decode_keeps_array_lengths(spark):
    got = {r.source_file: r for r in G.decode(payloads(spark)).collect()}
    assert got["short.nc"].ok is False and len(got["short.nc"].flash_energy) == 1
    assert got["broken.nc"].flash_lat is None
    assert got["a.nc"].flash_time_offset_of_first_event == [-1.0, 1.0, None]


def test_completeness_counts_empty_hours_as_zero(spark):
    listing = spark.createDataFrame(
        [("P/2024/161/21/OR_s20241612100000_e1.nc", 10), ("P/2024/161/21/OR_s20241612100000_e1_c9.nc", 0)],
        "object_key string, size_bytes long",
    )
    grid = G.hour_grid(spark, dt.date(2024, 6, 9), dt.date(2024, 6, 9), [21, 22], "P")
    got = {r.prefix: (r.objects, r.starts, r.zero_byte, r.complete) for r in G.completeness(listing, grid, 1).collect()}
    assert got == {"P/2024/161/21/": (2, 1, 1, True), "P/2024/161/22/": (0, 0, 0, False)}


def test_list_objects_reads_no_content_and_skips_missing_prefixes(spark, scratch_dir):
    import os

    root = os.path.join(scratch_dir, "store")
    for rel, size in [("P/2024/161/21/a.nc", 5), ("P/2024/161/21/a.nc.md5", 2), ("P/2024/161/22/b.nc", 0)]:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
    listing = G.list_objects(spark, root, ["P/2024/161/21/", "P/2024/161/23/", "P/2024/161/22/"])
    got = sorted((r.object_key, r.size_bytes) for r in listing.collect())
    assert got == [("P/2024/161/21/a.nc", 5), ("P/2024/161/21/a.nc.md5", 2), ("P/2024/161/22/b.nc", 0)]
    assert "content" not in listing.columns
    manifest = G.manifest(listing, ["P/2024/161/21/"]).collect()
    assert sorted(r.file_name for r in manifest) == ["a.nc", "a.nc.md5"]
