"""Ingest of raw filing archives: yearly survey pages, zipped hourly CSVs, bulk JSON series,
legacy DBF tables and XBRL facts.

File-shaped inputs are read with `binaryFile`, one archive or workbook per
task, and decoded with `mapInPandas`; the decoders are plain functions of
bytes so other formats can be plugged in. Text formats with a Spark reader
(JSON lines, XML) use it directly so parsing stays in the JVM.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ---------------------------------------------------------------- yearly survey pages


def read_csv_page(content: bytes, skip_rows: int, skip_footer: int) -> pd.DataFrame:
    """Decode one survey page exported as CSV, skipping preamble and footer rows; all values as text."""
    text = content.decode("utf-8", errors="replace").splitlines()
    body = text[skip_rows: len(text) - skip_footer if skip_footer else None]
    return pd.read_csv(io.StringIO("\n".join(body)), dtype=str, keep_default_na=False)


def ingest_survey_pages(spark: SparkSession, path_glob: str, year_pattern: str,
                        column_maps: Mapping[int, Mapping[str, str]], skip_rows: Mapping[int, int],
                        skip_footer: Mapping[int, int], schema: StructType,
                        decode: Callable[[bytes, int, int], pd.DataFrame] = read_csv_page) -> DataFrame:
    """Union the yearly pages matching `path_glob` under one schema.

    The report year is read from each file name with `year_pattern`; each
    year has its own preamble and footer lengths and its own map from filed
    column names to schema names. Columns absent in a year are null; filed
    columns outside the map are dropped. Values are cast to the schema types.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    fields = [f.name for f in schema.fields if f.name != "report_year"]
    out_schema = "report_year int, " + ", ".join(f"`{n}` string" for n in fields)
    maps = {int(k): dict(v) for k, v in column_maps.items()}
    skips = {int(k): int(v) for k, v in skip_rows.items()}
    footers = {int(k): int(v) for k, v in skip_footer.items()}

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                year = int(re.search(year_pattern, path).group(1))
                page = decode(content, skips.get(year, 0), footers.get(year, 0))
                page = page.rename(columns={c: maps.get(year, {}).get(c.strip(), c.strip()) for c in page.columns})
                frame = pd.DataFrame({n: page[n] if n in page.columns else None for n in fields})
                frame.insert(0, "report_year", year)
                yield frame

    raw = files.mapInPandas(parse, out_schema)
    text = {f.name: F.when(F.trim(F.col(f"`{f.name}`")) == "", None).otherwise(F.col(f"`{f.name}`"))
            for f in schema.fields if f.name != "report_year"}
    return raw.select(F.col("report_year").cast("int"),
                      *[text[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields
                        if f.name != "report_year"])


# ---------------------------------------------------------------- zipped hourly CSVs


def ingest_zipped_csvs(spark: SparkSession, path_glob: str, schema: StructType,
                       rename: Mapping[str, str], archives: str | None = None, members: str | None = None) -> DataFrame:
    """Rows of every CSV inside (possibly nested) zip archives, with a fixed schema and renamed columns.

    One outer archive per task; nested zips are opened in memory. Filed
    columns are renamed by `rename` and those outside the schema dropped.
    `archives` is a condition on the partition columns of the folder, such as
    `state = 'tx'`; archives that fail it aren't read. Of the others, only
    members whose name holds a match of the pattern `members` are unpacked.
    """
    files = spark.read.format("binaryFile").load(path_glob)
    files = (files.where(archives) if archives else files).select("path", "content")
    names = [f.name for f in schema.fields]
    out_schema = ", ".join(f"`{n}` string" for n in names)
    mapping = dict(rename)

    def csvs(blob: bytes, wanted: str = "") -> Iterator[bytes]:
        with zipfile.ZipFile(io.BytesIO(blob)) as z:
            for info in z.infolist():
                if not re.search(wanted, info.filename):
                    continue
                data = z.read(info)
                if info.filename.lower().endswith(".zip"):
                    yield from csvs(data)
                elif info.filename.lower().endswith(".csv"):
                    yield data

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for data in csvs(content, members or ""):
                    page = pd.read_csv(io.BytesIO(data), dtype=str, keep_default_na=False)
                    page = page.rename(columns={c: mapping.get(c, c) for c in page.columns})
                    yield pd.DataFrame({n: page[n] if n in page.columns else None for n in names})

    raw = files.mapInPandas(parse, out_schema)
    return raw.select(*[F.when(F.col(f"`{f.name}`") == "", None).otherwise(F.col(f"`{f.name}`"))
                        .try_cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- bulk JSON-lines series

BULK_SERIES_SCHEMA = ("series_id string, name string, units string, f string, "
                      "data array<array<string>>")

# Bulk series kept for delivered fuel: receipts and average cost, each per heat content.
FUEL_SERIES_PATTERN = r"^ELEC\.(RECEIPTS|COST)(_BTU)?\."


def ingest_bulk_series(spark: SparkSession, path: str, series_pattern: str = FUEL_SERIES_PATTERN
                       ) -> tuple[DataFrame, DataFrame]:
    """Keep matching series of a bulk JSON-lines file; return (metadata, observations).

    Observation dates come as YYYY (annual), YYYYQn (quarterly) or YYYYMM
    (monthly), depending on the series; each becomes the first day of its
    period.
    """
    raw = spark.read.schema(BULK_SERIES_SCHEMA).json(path).where(F.col("series_id").rlike(series_pattern))
    meta = raw.select("series_id", "name", "units", F.col("f").alias("frequency"))
    obs = raw.select("series_id", F.explode("data").alias("pair")).select(
        "series_id", F.col("pair")[0].alias("period"), F.col("pair")[1].try_cast("double").alias("value"))
    p = F.col("period")
    date = (F.when(p.rlike(r"^\d{4}$"), F.make_date(p.cast("int"), F.lit(1), F.lit(1)))
            .when(p.rlike(r"^\d{4}Q[1-4]$"), F.make_date(F.substring(p, 1, 4).cast("int"),
                                                         (F.substring(p, 6, 1).cast("int") - 1) * 3 + 1, F.lit(1)))
            .when(p.rlike(r"^\d{6}$"), F.make_date(F.substring(p, 1, 4).cast("int"),
                                                   F.substring(p, 5, 2).cast("int"), F.lit(1))))
    return meta, obs.select("series_id", date.alias("report_date"), "value")


# Bulk series id parts: ELEC.<metric>.<fuel>-<region>-<sector>.<frequency>
SERIES_KEY_NAMES = ["metric", "fuel_agg", "geo_agg", "sector_agg", "frequency"]
FUEL_AGG_NAMES = {"COW": "all_coal", "BIT": "bituminous", "SUB": "subbituminous", "LIG": "lignite",
                  "NG": "natural_gas", "PEL": "petroleum_liquids", "PC": "petroleum_coke"}
SECTOR_AGG_NAMES = {"98": "electric_power", "99": "all_sectors", "1": "electric_utility", "94": "independent_power"}
FREQUENCY_NAMES = {"A": "annual", "Q": "quarterly", "M": "monthly"}


def split_series_ids(series: DataFrame, id_col: str = "series_id") -> DataFrame:
    """Five labelled keys from compound series ids, with fuel, sector and frequency codes made readable."""
    from powerloom.functions.codes import lookup
    parts = F.split(F.col(id_col), r"[.\-]")
    return series.select(
        id_col,
        F.lower(F.get(parts, 1)).alias("metric"),
        F.coalesce(lookup(FUEL_AGG_NAMES, F.get(parts, 2)), F.get(parts, 2)).alias("fuel_agg"),
        F.get(parts, 3).alias("geo_agg"),
        F.coalesce(lookup(SECTOR_AGG_NAMES, F.get(parts, 4)), F.get(parts, 4)).alias("sector_agg"),
        lookup(FREQUENCY_NAMES, F.get(parts, 5)).alias("frequency"),
    )


# ---------------------------------------------------------------- legacy DBF tables


def decode_dbf(content: bytes, encoding: str = "latin-1") -> pd.DataFrame:
    """Decode a dBase table: all fields as stripped text; deleted records skipped.

    Numeric fields tolerate padding and a lone '.', which become empty. Text
    fields over 255 characters keep the high byte of their length in the
    decimals byte, which has no other use there.
    """
    n_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields = []
    pos = 32
    while content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        ftype = chr(content[pos + 11])
        length = content[pos + 16] + (content[pos + 17] << 8 if ftype == "C" else 0)
        fields.append((name, ftype, length))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = content[start:start + record_len]
        if not rec or rec[:1] == b"*":
            continue
        off, row = 1, {}
        for name, ftype, length in fields:
            raw = rec[off:off + length].decode(encoding).strip()
            if ftype in "NF" and raw in (".", "-"):
                raw = ""
            row[name.lower()] = raw
            off += length
        rows.append(row)
    return pd.DataFrame(rows, columns=[f[0].lower() for f in fields], dtype=str)


def ingest_dbf_tables(spark: SparkSession, path_glob: str, year_pattern: str, schema: StructType,
                      years: Sequence[int] | None = None,
                      decode: Callable[[bytes], pd.DataFrame] = decode_dbf) -> DataFrame:
    """Union one legacy table over many yearly archives; absent years are simply not matched."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    names = [f.name for f in schema.fields if f.name != "report_year"]
    out_schema = "report_year int, " + ", ".join(f"`{n}` string" for n in names)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                year = int(re.search(year_pattern, path).group(1))
                t = decode(content)
                frame = pd.DataFrame({n: t[n] if n in t.columns else None for n in names})
                frame.insert(0, "report_year", year)
                yield frame

    raw = files.mapInPandas(parse, out_schema)
    if years is not None:
        raw = raw.where(F.col("report_year").isin(list(years)))
    return raw.select("report_year", *[F.when(F.col(f"`{n}`") == "", None).otherwise(F.col(f"`{n}`"))
                                       .try_cast(schema[n].dataType).alias(n) for n in names])


# ---------------------------------------------------------------- XBRL facts


def ingest_xbrl(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Facts of XBRL filings as (instant facts, duration facts, concept metadata).

    Contexts give each fact its entity, period and axis member; facts join to
    the contexts of their own filing. Instant facts carry a date, duration facts
    a start and end date.
    """
    filing = F.col("_metadata.file_path").alias("filing")  # context ids repeat from filing to filing
    ctx = spark.read.format("xml").option("rowTag", "context").load(path).select(
        filing,
        F.col("_id").alias("context_id"), F.col("entity").cast("long").alias("entity_id"),
        F.col("period.instant").cast("date").alias("instant"),
        F.col("period.startDate").cast("date").alias("start_date"),
        F.col("period.endDate").cast("date").alias("end_date"),
        F.col("axis").cast("string").alias("axis_member"))
    facts = spark.read.format("xml").option("rowTag", "fact").load(path).select(
        filing, F.col("_name").alias("concept"), F.col("_contextRef").alias("context_id"),
        F.col("_VALUE").cast("double").alias("value"))
    j = facts.join(ctx, ["filing", "context_id"])
    instant = j.where(F.col("instant").isNotNull()).select(
        "entity_id", "instant", "axis_member", "concept", "value")
    duration = j.where(F.col("instant").isNull()).select(
        "entity_id", "start_date", "end_date", "axis_member", "concept", "value")
    meta = j.groupBy("concept").agg(
        F.when(F.max(F.col("instant").isNotNull().cast("int")) == 1, "instant").otherwise("duration")
        .alias("period_type"), F.count(F.lit(1)).alias("n_facts"))
    return instant, duration, meta


# ---------------------------------------------------------------- provisional updates


def append_provisional(annual: DataFrame, monthly: DataFrame, annual_maturity: str = "final",
                       monthly_maturity: str = "monthly_update", maturity_col: str = "data_maturity") -> DataFrame:
    """Append monthly updates to an annual page, labelling each row's filing maturity.

    Rows that already carry a maturity (such as 'provisional' early releases)
    keep it; columns present in only one source are null in the other.
    """
    def label(df: DataFrame, default: str) -> DataFrame:
        if maturity_col in df.columns:
            return df.withColumn(maturity_col, F.coalesce(F.col(maturity_col), F.lit(default)))
        return df.withColumn(maturity_col, F.lit(default))

    return label(annual, annual_maturity).unionByName(label(monthly, monthly_maturity), allowMissingColumns=True)
