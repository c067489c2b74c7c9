"""Jobs over the staged series CSV files of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.scratch import cut_lineage
from flashframe.sinks.files import move_files
from flashframe.sources import staged as ST
from flashframe.sources.tables import read_table

PREVIEW_ROWS = 20
# Series read by the staged-series scan when none is named.
DEFAULT_SERIES = "ene"


def staged_series(spark: SparkSession, tables_dir: str, series: str = DEFAULT_SERIES) -> DataFrame:
    """Valid data lines of one series' staged files (latest arrival per name)."""
    return ST.series_rows(read_table(spark, tables_dir, "staged_files"), series)


def staged_bad_lines(spark: SparkSession, tables_dir: str, series: str | None = None) -> DataFrame:
    """Data, bad and blank line counts per staged file (latest arrival per name)."""
    return ST.bad_line_counts(read_table(spark, tables_dir, "staged_files"), series)


def staged_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each staged file goes: batch (lat, lon), stream (ene) or ignored."""
    return ST.route(read_table(spark, tables_dir, "staged_files"))


STAGED_ROUTES_SQL = """
SELECT DISTINCT file_name,
  CASE WHEN file_name LIKE '%.lat.csv' OR file_name LIKE '%.lon.csv' THEN 'batch'
       WHEN file_name LIKE '%.ene.csv' THEN 'stream' ELSE 'ignored' END AS route
FROM staged_files
"""


def staged_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, line counts, bad lines, CRLF, truncation and quarantine flag per staged file."""
    return ST.file_checks(read_table(spark, tables_dir, "staged_files"))


def quarantine_landing(spark: SparkSession, landing: str, quarantine_dir: str) -> DataFrame:
    """Checks every series file in a landing folder and moves the failing ones aside.

    A file fails on a wrong header, any bad line or a cut-off last line. Returns the report of
    :func:`flashframe.sources.staged.file_checks`; quarantined files are no longer in ``landing``.
    """
    report = cut_lineage(ST.file_checks(ST.read_landing_folder(spark, landing, "*.csv")))
    move_files(report.where(F.col("quarantined")), landing, quarantine_dir)
    return report


def staged_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each staged granule's three series files line up row for row."""
    return ST.alignment(read_table(spark, tables_dir, "staged_files"))


def staged_coordinates_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lon lines joined to staged lat lines on equal non-null time: ``timestamp, lon, lat``."""
    staged = read_table(spark, tables_dir, "staged_files")
    lon = ST.series_rows(staged, "lon").select("ts_date", F.col("value").alias("lon"))
    lat = ST.series_rows(staged, "lat").select("ts_date", F.col("value").alias("lat"))
    return lon.join(lat, "ts_date").select(F.col("ts_date").alias("timestamp"), "lon", "lat")


def staged_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` staged joined rows by timestamp, lon, lat (nulls last)."""
    return staged_coordinates_joined(spark, tables_dir).orderBy(
        F.asc_nulls_last("timestamp"), F.asc_nulls_last("lon"), F.asc_nulls_last("lat")
    ).limit(n)


def staged_lines_sql(arrival: str = "latest", suffix_filter: str = "") -> str:
    """DuckDB SQL for the classified lines of each staged file (``latest`` or ``first`` arrival).

    Columns: ``file_name, series, staged_at, line_no, line, kind, ts_date, value``.
    """
    order = "DESC" if arrival == "latest" else "ASC"
    where = f"AND file_name LIKE '%{suffix_filter}'" if suffix_filter else ""
    return rf"""
WITH f AS (SELECT file_name, staged_at, content FROM staged_files
           WHERE TRUE {where}
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY staged_at {order}) = 1),
     p AS (SELECT file_name, staged_at, string_split(content, chr(10)) AS parts FROM f),
     u AS (SELECT file_name, staged_at, len(parts) AS n, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece FROM p),
     c AS (SELECT file_name, staged_at, i - 1 AS line_no,
                  CASE WHEN i < n THEN regexp_replace(piece, '\r$', '') ELSE piece END AS line, i = n AS last FROM u),
     k AS (SELECT * FROM c WHERE NOT (last AND line = '')),
     t AS (SELECT *, split_part(line, ',', 1) AS tt, split_part(line, ',', 2) AS vt,
                  len(string_split(line, ',')) AS nf FROM k),
     v AS (SELECT *, CASE WHEN line_no = 0 THEN 'header' WHEN line = '' THEN 'blank'
                          WHEN nf = 2
                               AND (tt = '' OR (regexp_full_match(tt, '(\d{{4}}-\d{{2}}-\d{{2}}) (\d{{2}}):(\d{{2}}):(\d{{2}})(\.\d{{1,6}})?')
                                                AND try_cast(tt AS TIMESTAMP) IS NOT NULL))
                               AND (vt = '' OR regexp_full_match(vt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                          THEN 'data' ELSE 'bad' END AS kind FROM t)
SELECT file_name, regexp_extract(file_name, '\.(ene|lat|lon)\.csv$', 1) AS series, staged_at, line_no, line, kind,
       CASE WHEN kind = 'data' AND tt <> '' THEN timezone('UTC', try_cast(tt AS TIMESTAMP)) END AS ts_date,
       CASE WHEN kind = 'data' AND vt <> '' THEN CAST(vt AS DOUBLE) END AS value
FROM v
"""


STAGED_SERIES_SQL = f"""
SELECT ts_date, value, file_name AS source_file FROM ({staged_lines_sql('latest', '.' + DEFAULT_SERIES + '.csv')}) l
WHERE kind = 'data'
"""

STAGED_COORDINATES_JOINED_SQL = f"""
WITH lo AS (SELECT ts_date, value AS lon FROM ({staged_lines_sql('latest', '.lon.csv')}) l WHERE kind = 'data'),
     la AS (SELECT ts_date, value AS lat FROM ({staged_lines_sql('latest', '.lat.csv')}) l WHERE kind = 'data')
SELECT lo.ts_date AS timestamp, lo.lon, la.lat FROM lo JOIN la ON lo.ts_date = la.ts_date
"""

STAGED_PREVIEW_SQL = f"""
SELECT * FROM ({STAGED_COORDINATES_JOINED_SQL}) j
ORDER BY timestamp ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST LIMIT {PREVIEW_ROWS}
"""

FIRST_ARRIVAL_ENERGY_SQL = f"""
SELECT ts_date, value AS energy, file_name AS source_file FROM ({staged_lines_sql('first', '.ene.csv')}) l
WHERE kind = 'data'
"""

ENERGY_TABLE_SQL = f"SELECT ts_date AS timestamp, energy FROM ({FIRST_ARRIVAL_ENERGY_SQL}) e"

MINUTE_REPORT_SQL = f"""
SELECT date_trunc('minute', ts_date) AS minute_start, count(*) AS flashes, sum(energy) AS total_energy, max(energy) AS max_energy
FROM ({FIRST_ARRIVAL_ENERGY_SQL}) e WHERE ts_date IS NOT NULL GROUP BY 1
"""

ENERGY_PROGRESS_SQL = f"""
WITH l AS ({staged_lines_sql('first', '.ene.csv')})
SELECT row_number() OVER (ORDER BY min(staged_at), file_name) AS file_order, file_name,
       count(*) FILTER (WHERE kind = 'data') AS input_rows
FROM l GROUP BY file_name
"""

INCREMENTAL_LEDGER_SQL = f"""
WITH l AS ({staged_lines_sql('first')})
SELECT file_name, series, count(*) FILTER (WHERE kind = 'data') AS data_rows
FROM l WHERE series <> '' GROUP BY file_name, series
"""

STAGED_FILE_REPORT_SQL = rf"""
WITH l AS ({staged_lines_sql('latest')}),
     a AS (SELECT file_name, count(*) AS arrivals FROM staged_files GROUP BY file_name),
     c AS (SELECT file_name, content FROM staged_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY staged_at DESC) = 1),
     h AS (SELECT file_name, CASE regexp_extract(file_name, '\.(ene|lat|lon)\.csv$', 1)
                  WHEN 'ene' THEN 'ts_date,energy' WHEN 'lat' THEN 'ts_date,lat' WHEN 'lon' THEN 'ts_date,lon' END AS expected
           FROM a),
     g AS (SELECT l.file_name, max(l.series) AS series,
                  coalesce(bool_or(l.line_no = 0 AND l.line = h.expected), FALSE) AS header_ok,
                  count(*) FILTER (WHERE kind = 'data') AS data_rows, count(*) FILTER (WHERE kind = 'blank') AS blank_rows,
                  count(*) FILTER (WHERE kind = 'bad') AS bad_rows
           FROM l JOIN h USING (file_name) GROUP BY l.file_name)
SELECT c.file_name, nullif(coalesce(g.series, regexp_extract(c.file_name, '\.(ene|lat|lon)\.csv$', 1)), '') AS series,
       a.arrivals, coalesce(g.header_ok, FALSE) AS header_ok, coalesce(g.data_rows, 0) AS data_rows,
       coalesce(g.blank_rows, 0) AS blank_rows, coalesce(g.bad_rows, 0) AS bad_rows,
       contains(c.content, chr(13) || chr(10)) AS crlf,
       len(c.content) > 0 AND NOT ends_with(c.content, chr(10)) AS truncated,
       NOT coalesce(g.header_ok, FALSE) OR coalesce(g.bad_rows, 0) > 0 OR (len(c.content) > 0 AND NOT ends_with(c.content, chr(10))) AS quarantined
FROM c JOIN a USING (file_name) LEFT JOIN g USING (file_name)
"""

STAGED_ALIGNMENT_SQL = rf"""
WITH l AS (SELECT *, regexp_replace(file_name, '\.(ene|lat|lon)\.csv$', '') AS granule FROM ({staged_lines_sql('latest')}) x
           WHERE series <> ''),
     files AS (SELECT DISTINCT granule, series FROM l),
     d AS (SELECT granule, series, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos, split_part(line, ',', 1) AS tt
           FROM l WHERE kind = 'data'),
     cnt AS (SELECT f.granule, f.series, count(d.pos) AS n FROM files f LEFT JOIN d USING (granule, series) GROUP BY 1, 2),
     g AS (SELECT granule,
                  max(n) FILTER (WHERE series = 'ene') AS ene_rows, max(n) FILTER (WHERE series = 'lat') AS lat_rows,
                  max(n) FILTER (WHERE series = 'lon') AS lon_rows FROM cnt GROUP BY granule),
     mism AS (SELECT granule, count(*) AS bad FROM (
                SELECT granule, pos, count(DISTINCT tt) AS dt, count(*) AS c FROM d GROUP BY granule, pos) z
              WHERE dt > 1 OR c < 3 GROUP BY granule)
SELECT g.granule, g.ene_rows, g.lat_rows, g.lon_rows,
       coalesce(g.ene_rows IS NOT NULL AND g.lat_rows IS NOT NULL AND g.lon_rows IS NOT NULL
                AND g.ene_rows = g.lat_rows AND g.lat_rows = g.lon_rows AND mism.bad IS NULL, FALSE) AS aligned
FROM g LEFT JOIN mism USING (granule)
"""
