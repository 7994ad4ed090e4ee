"""Physical layouts for fast reads, and export to a relational database.

Parquet keeps min/max statistics per row group, so a table written in the order of the
columns readers filter on lets the scan skip most row groups. A plain sort helps its first
column only. The project table is read by disaster, by state or by declaration date alone,
so it follows a space-filling curve: each column is cut into ranges of about equally many
rows, and the bits of the range numbers are interleaved. Every file then holds few ranges of
each column. Columns for point reads get Bloom filters, which skip row groups that lack a
value inside their range. Range partitioning on the full order splits a hot leading value
(one large disaster) over several files instead of one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROJECT_ORDER = ("disaster_number", "state_abbreviation", "declaration_date")
POINT_READS = ("pw_number", "applicant_id")
METRICS_ORDER = ("disaster_number", "state_abbreviation")
DATES = "-dates"  # ends the folder that tells which dates each file holds
CURVE_BITS = 5  # each column is cut into 2^5 ranges
BORDER_ACCURACY = 1000  # borders are off by a thousandth of the rows at most


def _as_number(df: DataFrame, column: str) -> Column:
    """A number in the order of the column: of a text, its first six bytes."""
    if dict(df.dtypes)[column] == "string":
        start = F.rpad(F.substring(F.encode(column, "UTF-8"), 1, 6), 6, F.lit(b"\0"))
        return F.conv(F.hex(start), 16, 10).cast("double")
    if dict(df.dtypes)[column].startswith(("timestamp", "date")):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("double")


def _range_bits(number: Column, cuts: Sequence[float], bits: int, step: int, turn: int) -> Column:
    """Bits of the range that `number` falls in, `step` places apart from `turn` on.

    The range is found by halving, so a row is compared `bits` times.
    """
    def below(first: int, last: int) -> Column:
        if first == last:
            return F.lit(sum((first >> bit & 1) << (bit * step + turn) for bit in range(bits))).cast("bigint")
        middle = (first + last) // 2
        return F.when(number < cuts[middle], below(first, middle)).otherwise(below(middle + 1, last))

    lowest = F.lit(0).cast("bigint")
    return F.when(number.isNull(), lowest).otherwise(below(0, len(cuts)))


def curve_place(df: DataFrame, columns: Sequence[str], bits: int = CURVE_BITS) -> DataFrame:
    """`df` with `_place`, a row's place on a space-filling (Morton) curve through `columns`; null counts as lowest.

    One aggregation finds the borders of the ranges: 2^bits - 1 numbers for each column.
    """
    numbers = {c: _as_number(df, c) for c in columns}
    shares = [k / 2**bits for k in range(1, 2**bits)]
    borders = df.agg(*[F.percentile_approx(n, shares, BORDER_ACCURACY).alias(c) for c, n in numbers.items()]).first()
    place = F.lit(0).cast("bigint")
    for turn, column in enumerate(columns):
        place = place + _range_bits(F.col(f"_number_{column}"), borders[column] or [], bits, len(columns), turn)
    numbered = df.withColumns({f"_number_{c}": n for c, n in numbers.items()})
    return numbered.withColumn("_place", place).drop(*[f"_number_{c}" for c in columns])


def clustered(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by `order` (a layout, not a result order)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, order: Sequence[Column], *, num_partitions: int | None = None,
                    max_records_per_file: int | None = None, options: Mapping[str, str] | None = None) -> str:
    writer = clustered(df, order, num_partitions).drop("_place").write.mode("error").options(**(options or {}))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def write_clustered_projects(projects: DataFrame, path: str, *, num_partitions: int | None = None) -> str:
    """The project table along the curve, with Bloom filters on the columns of POINT_READS."""
    order = [F.col("_place"), *[F.col(c).asc_nulls_last() for c in (*PROJECT_ORDER, "pw_number")]]
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in POINT_READS}
    write_clustered(curve_place(projects, PROJECT_ORDER), path, order, num_partitions=num_partitions, options=blooms)
    declared = projects.sparkSession.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("declaration_date").alias("first"), F.max("declaration_date").alias("last")
    )
    declared.coalesce(1).write.parquet(path + DATES)
    return path


def declared_between(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Projects of a clustered table declared in [start, end), from the files that can hold any.

    Spark doesn't compare times without a zone to Parquet statistics, so the range of each
    file stands in a small table beside the projects.
    """
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    files = spark.read.parquet(path + DATES).where((F.col("last") >= start) & (F.col("first") < end)).select("file").collect()
    table = spark.read.schema(spark.read.parquet(path).schema)
    rows = table.parquet(*[f"{path}/{r.file}" for r in files]) if files else spark.read.parquet(path)
    return rows.where((F.col("declaration_date") >= start) & (F.col("declaration_date") < end))


def write_clustered_tables(projects: DataFrame, metrics: DataFrame, samples: DataFrame, root: str,
                           *, num_partitions: int | None = None) -> dict[str, str]:
    """Project table along a curve through disaster, state and declaration date; metrics fact
    by (disaster, state); project fact by amount, largest first."""
    root = root.rstrip("/")
    return {
        "public_assistance_projects": write_clustered_projects(
            projects, f"{root}/public_assistance_projects", num_partitions=num_partitions),
        "fact_disaster_metrics": write_clustered(
            metrics, f"{root}/fact_disaster_metrics", [F.col(c).asc_nulls_last() for c in METRICS_ORDER],
            num_partitions=num_partitions),
        "fact_project_samples": write_clustered(
            samples, f"{root}/fact_project_samples",
            [F.col("project_amount").desc_nulls_last(), F.col("project_id").asc()], num_partitions=num_partitions),
    }


# -- relational export ----------------------------------------------------------

ENV_HOST, ENV_DB, ENV_USER, ENV_PASSWORD = "POSTGRES_HOST", "POSTGRES_DB", "POSTGRES_USER", "POSTGRES_PASSWORD"


def jdbc_settings(environ: dict[str, str] | None = None) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties from the environment (PostgreSQL)."""
    env = os.environ if environ is None else environ
    missing = [k for k in (ENV_HOST, ENV_DB, ENV_USER, ENV_PASSWORD) if not env.get(k)]
    if missing:
        raise KeyError(f"database settings missing from the environment: {missing}")
    url = f"jdbc:postgresql://{env[ENV_HOST]}/{env[ENV_DB]}"
    props = {"user": env[ENV_USER], "password": env[ENV_PASSWORD], "driver": "org.postgresql.Driver"}
    return url, props


def export_to_database(df: DataFrame, table: str, mode: str = "replace", *, url: str | None = None,
                       properties: dict[str, str] | None = None, batch_size: int = 10000,
                       num_partitions: int | None = None) -> None:
    """Write `df` to `table` over JDBC in batches; `replace` truncates and refills the
    existing table (keeping its key constraint), `append` adds rows."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    if url is None:
        url, env_props = jdbc_settings()
        properties = {**env_props, **(properties or {})}
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.option("batchsize", batch_size).option("truncate", "true")
    writer.jdbc(url, table, mode="overwrite" if mode == "replace" else "append", properties=properties or {})
