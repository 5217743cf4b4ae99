"""Per-series views of clean readings: selections, chart points, statistics and checks.

Statistics are single aggregations keyed by series with map-side partial
aggregation.  Ordered views (chart points, gaps, late lines) use the two-pass
helpers of ``ordering`` so that one long series never needs a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamtable.operators.devices import SERIES_KEY, channel_code
from beamtable.operators.ingest import REGISTER_GROUP
from beamtable.operators.ordering import file_ranks, number_rows, packed_line, packed_rank, with_file_order
from beamtable.operators.wide import CELL_KEY

# Seconds of uptime per ordering bucket of chart points.
UPTIME_BUCKET = 3600.0
# Rounds per bucket when looking for the previous present round.
ROUND_BUCKET = 4096


def code_label(func: Column, tp: Column) -> Column:
    """Display label of an unlabelled channel, e.g. ``RPTCURR tp=8``."""
    return F.concat(func, F.lit(" tp="), tp.cast("string"))


def slot_data(readings: DataFrame, node_id: int, slot: int, func: str = "") -> DataFrame:
    """Clean rows of one node and slot, optionally of one channel group (exact match)."""
    cond = (F.col("node_id") == F.lit(node_id)) & (F.col("slot") == F.lit(slot))
    if func:
        cond = cond & (F.col("func") == F.lit(func))
    return readings.filter(cond)


def _point_order() -> list[Column]:
    return [F.col("uptime"), F.col("source_file"), F.col("line_no")]


def channel_series(readings: DataFrame, saved: DataFrame, node_id: int, slot: int, func: str, tp: int) -> DataFrame:
    """Chart points of one series: uptime, value and round, numbered by uptime, with its label."""
    rows = readings.filter(
        (F.col("node_id") == node_id) & (F.col("slot") == slot) & (F.col("func") == func) & (F.col("tp") == tp)
        & F.col("uptime").isNotNull()
    )
    numbered = number_rows(rows, SERIES_KEY, _point_order(), F.floor(F.col("uptime") / UPTIME_BUCKET), "point")
    label = saved.select(*SERIES_KEY, F.col("name").alias("saved_name"), F.col("unit").alias("saved_unit"))
    joined = numbered.join(label, SERIES_KEY, "left")
    named = F.length(F.coalesce(F.col("saved_name"), F.lit(""))) > 0
    text = F.when(
        named, F.concat(F.col("saved_name"), F.lit(" ("), F.coalesce(F.col("saved_unit"), F.lit("")), F.lit(")"))
    ).otherwise(code_label(F.col("func"), F.col("tp")))
    return joined.select("point", "uptime", "val_float", "sample_seq", text.alias("label"))


def slot_series(readings: DataFrame) -> DataFrame:
    """Chart points of every series, numbered by uptime within the series, labelled by code."""
    rows = readings.filter(F.col("uptime").isNotNull())
    numbered = number_rows(rows, SERIES_KEY, _point_order(), F.floor(F.col("uptime") / UPTIME_BUCKET), "point")
    return numbered.select(
        *SERIES_KEY, "point", "uptime", "val_float", code_label(F.col("func"), F.col("tp")).alias("label")
    )


def preview_rows(readings: DataFrame, source_file: str, n: int = 100) -> DataFrame:
    """The first ``n`` clean lines of a file, shown sorted by round (or uptime when no round).

    The cut is by line number first; the sort only reorders the kept lines.
    """
    rows = readings.filter(F.col("source_file") == source_file)
    file_has_seq = rows.groupBy("source_file").agg(F.max(F.col("sample_seq").isNotNull()).alias("has_seq"))
    first = rows.orderBy("line_no").limit(n).join(file_has_seq, "source_file")
    keyed = first.withColumn(
        "sort_key", F.when(F.col("has_seq"), F.col("sample_seq").cast("double")).otherwise(F.col("uptime"))
    )
    order = Window.orderBy(F.col("sort_key").asc_nulls_last(), F.col("line_no"))
    return keyed.select(
        F.row_number().over(order).cast("bigint").alias("pos"),
        "line_no",
        "sample_seq",
        "node_id",
        "slot",
        "func",
        "tp",
        "val_float",
        "uptime",
    )


def series_moments(readings: DataFrame) -> DataFrame:
    """Count, mean, sample spread, extremes and uptime span of every series."""
    v = F.col("val_float")
    stats = readings.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.var_samp(v).alias("variance"),
        F.min(v).alias("vmin"),
        F.max(v).alias("vmax"),
        F.min("uptime").alias("uptime_min"),
        F.max("uptime").alias("uptime_max"),
    )
    return stats.withColumn(
        "max_dev", F.greatest(F.col("vmax") - F.col("mean"), F.col("mean") - F.col("vmin"))
    )


def channel_stats(readings: DataFrame, saved: DataFrame) -> DataFrame:
    """Summary statistics of every series with its display label."""
    moments = series_moments(readings)
    label = saved.select(*SERIES_KEY, F.col("name").alias("saved_name"))
    joined = moments.join(label, SERIES_KEY, "left")
    text = F.when(F.length(F.coalesce(F.col("saved_name"), F.lit(""))) > 0, F.col("saved_name")).otherwise(
        code_label(F.col("func"), F.col("tp"))
    )
    return joined.select(
        *SERIES_KEY, text.alias("label"), "n", "mean", "std", "max_dev", "uptime_min", "uptime_max"
    )


def channel_variance(readings: DataFrame) -> DataFrame:
    """Sample variance and standard deviation of every series."""
    return series_moments(readings).select(*SERIES_KEY, "n", "variance", "std")


def sample_gaps(readings: DataFrame) -> DataFrame:
    """Maximal runs of absent rounds strictly inside each series' span.

    The previous present round of each present round is found within round
    buckets, and across buckets through the per-bucket maximum of the buckets
    before, so a long series is never held by one task.
    """
    present = readings.filter(F.col("sample_seq").isNotNull()).select(*SERIES_KEY, "sample_seq").distinct()
    bucketed = present.withColumn("bucket", F.floor(F.col("sample_seq") / ROUND_BUCKET))
    per_bucket = bucketed.groupBy(*SERIES_KEY, "bucket").agg(F.max("sample_seq").alias("bucket_max"))
    earlier = Window.partitionBy(*SERIES_KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*SERIES_KEY, "bucket", F.max("bucket_max").over(earlier).alias("carry"))
    joined = bucketed.join(carry, [*SERIES_KEY, "bucket"])
    within = Window.partitionBy(*SERIES_KEY, "bucket").orderBy("sample_seq")
    prev = F.coalesce(F.lag("sample_seq").over(within), F.col("carry"))
    with_prev = joined.withColumn("prev", prev)
    gaps = with_prev.filter(F.col("prev").isNotNull() & (F.col("sample_seq") - F.col("prev") > 1))
    return gaps.select(
        *SERIES_KEY,
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("sample_seq") - 1).alias("gap_end"),
        (F.col("sample_seq") - F.col("prev") - 1).alias("length"),
    )


def pivot_collisions(readings: DataFrame) -> DataFrame:
    """Training-table cells fed by several readings, with the value the table keeps."""
    grouped = (
        with_file_order(readings.filter(F.col("sample_seq").isNotNull()))
        .groupBy(*CELL_KEY)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            F.count_distinct("val_float").cast("bigint").alias("distinct_values"),
            F.min_by("val_float", "__order").alias("chosen"),
            F.min("val_float").alias("min_value"),
            F.max("val_float").alias("max_value"),
        )
    )
    return grouped.filter(F.col("readings") >= 2)


def late_rows(readings: DataFrame) -> DataFrame:
    """Readings whose slot already reached a later round in a file that sorts before theirs.

    The largest round per (slot, file) is a small table; a window over it gives
    the largest round of all earlier files, which joins back to the readings.
    """
    rows = readings.filter(F.col("sample_seq").isNotNull())
    per_file = rows.groupBy("node_id", "slot", "source_file").agg(F.max("sample_seq").alias("file_max"))
    earlier = Window.partitionBy("node_id", "slot").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_file.select("node_id", "slot", "source_file", F.max("file_max").over(earlier).alias("ahead"))
    joined = rows.join(ahead, ["node_id", "slot", "source_file"])
    return joined.filter(F.col("ahead") > F.col("sample_seq")).select(
        "source_file",
        "line_no",
        "node_id",
        "slot",
        "func",
        "tp",
        "sample_seq",
        (F.col("ahead") - F.col("sample_seq")).alias("behind"),
    )


def heavy_keys(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Nodes and series holding at least ``min_share`` of all readings.

    Counts are exact: a grouping-sets aggregation with map-side combine produces
    one small row per node and per series, which is as cheap as a sketch here.
    """
    keyed = readings.select(
        F.col("node_id").cast("string").alias("node_key"),
        F.concat(
            F.col("node_id").cast("string"), F.lit("/"), F.col("slot").cast("string"), F.lit("/"),
            channel_code(F.col("func"), F.col("tp")),
        ).alias("series_key"),
    )
    counted = keyed.groupingSets([["node_key"], ["series_key"]], "node_key", "series_key").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("readings")
    )
    total = readings.agg(F.count(F.lit(1)).alias("total"))  # one row
    shaped = counted.crossJoin(F.broadcast(total)).select(
        F.when(F.col("gid") == 1, "node").when(F.col("gid") == 2, "series").alias("dimension"),
        F.coalesce("node_key", "series_key").alias("key"),
        F.col("readings").cast("double").alias("readings"),
        "total",
    )
    return shaped.filter(F.col("dimension").isNotNull() & (F.col("readings") >= F.col("total") * min_share)).select(
        "dimension", "key", "readings", (F.col("readings") / F.col("total")).alias("share")
    )


def approx_ingest_summary(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct devices, series and rounds."""
    return readings.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
        F.approx_count_distinct("node_id", rsd).cast("double").alias("devices"),
        F.approx_count_distinct(F.struct(*SERIES_KEY), rsd).cast("double").alias("series"),
        F.approx_count_distinct("sample_seq", rsd).cast("double").alias("samples"),
    )


def deduplicate_by_time(readings: DataFrame, keep: str = "first") -> DataFrame:
    """One reading per series and uptime instant, the first or last in file order.

    Rows without uptime pass through.  Other channels at the same instant stay.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    cols = ["source_file", "line_no", "sample_seq", "node_id", "slot", "func", "tp", "val_float", "uptime"]
    timed = readings.filter(F.col("uptime").isNotNull())
    ranks = file_ranks(timed)
    first = keep == "first"
    pick, pick_by = (F.min, F.min_by) if first else (F.max, F.max_by)
    # Every value picked has a fixed width, so rows are hashed, not sorted, and shuffled once.
    chosen = with_file_order(timed, ranks=ranks).groupBy(*SERIES_KEY, "uptime").agg(
        pick("__order").alias("__order"), *[pick_by(c, "__order").alias(c) for c in ("sample_seq", "val_float")]
    )
    kept = chosen.withColumn("__file_rank", packed_rank("__order")).withColumn("line_no", packed_line("__order")).join(
        ranks, "__file_rank"
    )
    untimed = readings.filter(F.col("uptime").isNull()).select(*cols)
    return kept.select(*cols).unionByName(untimed)


def daily_drift(soak: DataFrame) -> DataFrame:
    """Per series and UTC day: readings, their mean, and its change since the day before and the first day.

    Register read-backs and readings without a finite value are left out, exact repeats count once.
    Days without readings have no row; ``change`` then compares with the last day that has one.
    """
    value = F.col("val_float")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86_400).cast("int"))
    rows = soak.filter((F.col("func") != REGISTER_GROUP) & finite).distinct()
    daily = rows.groupBy(*SERIES_KEY, day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("val_float").alias("mean")
    )
    days = Window.partitionBy(*SERIES_KEY).orderBy("day")  # one row per day
    return daily.select(
        *SERIES_KEY, "day", "n", "mean",
        (F.col("mean") - F.lag("mean").over(days)).alias("change"),
        (F.col("mean") - F.first("mean").over(days)).alias("drift"),
    )
