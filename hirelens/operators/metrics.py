"""Monitoring rules over metric samples, as batch time-series jobs.

Evaluation times are the multiples of 15 s between the first and last
sample.  At time t a series has the value of its latest sample in
(t - 5 min, t].  Instead of looking back from every t, each sample is
spread onto the (at most 20) grid times it can serve and the latest one per
(series, t) wins: a map-side-combinable ``max_by``, so a hot series never
lands in one task.

Runs of consecutive evaluation times where a rule holds are found in two
levels: islands inside (group, UTC day) windows, bounded in size, then
day segments stitched per group, which only sees one row per segment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_US = 15_000_000
LOOKBACK_US = 300_000_000
DAY_US = 86_400_000_000
SERIES = ["metric", "labels"]

# The monitored rules: (alert, metric, required job label or None, comparison, threshold, seconds).
SUSTAINED_RULES = (
    ("IndexerDown", "up", "indexer", "==", 0.0, 60),
    ("APIDown", "up", "api", "==", 0.0, 30),
    ("IndexerBlockLag", "indexer_block_lag", None, ">", 100.0, 120),
    ("PostgresHighConnections", "pg_stat_activity_count", None, ">", 80.0, 300),
)
RATIO_RULE = ("RedisHighMemory", "redis_memory_used_bytes", "redis_memory_max_bytes", 0.9, 300)
ERROR_RATE_RULE = ("APIHighErrorRate", "api_requests_total", 0.05, 120)
# How many seconds each rule must hold.
DURATIONS = {rule[0]: rule[-1] for rule in (*SUSTAINED_RULES, RATIO_RULE, ERROR_RATE_RULE)}


def clean_samples(samples: DataFrame) -> DataFrame:
    """Samples once each, with epoch micros and parsed labels."""
    once = samples.groupBy("metric", "labels", "ts").agg(F.any_value("value").alias("value"))
    lab = F.from_json(F.col("labels"), "map<string,string>")
    return once.select("metric", "labels", F.unix_micros("ts").alias("us"), "value",
                       lab["instance"].alias("instance"), lab["job"].alias("job"),
                       lab["status"].alias("status"))


def grid_bounds(samples: DataFrame) -> DataFrame:
    """One row: first and last evaluation time (epoch micros) of the whole table."""
    us = F.unix_micros("ts")
    return samples.agg(
        (F.ceil(F.min(us) / F.lit(STEP_US)) * STEP_US).cast("bigint").alias("g_min"),
        (F.floor(F.max(us) / F.lit(STEP_US)) * STEP_US).cast("bigint").alias("g_max"))


def _spread(df: DataFrame, bounds: DataFrame, start: Column, stop_excl: Column) -> DataFrame:
    """Rows repeated onto every grid time t with start <= t < stop_excl, within bounds."""
    first = (F.ceil(start / F.lit(STEP_US)) * STEP_US).cast("bigint")
    last = (F.floor((stop_excl - 1) / F.lit(STEP_US)) * STEP_US).cast("bigint")
    # ``bounds`` is a single row, so the cross join only attaches two columns.
    with_b = df.crossJoin(F.broadcast(bounds)).select(
        "*", F.greatest(first, F.col("g_min")).alias("_first"),
        F.least(last, F.col("g_max")).alias("_last"))
    with_b = with_b.where(F.col("_first") <= F.col("_last"))
    return with_b.withColumn("t", F.explode(F.sequence("_first", "_last", F.lit(STEP_US)))) \
                 .drop("_first", "_last", "g_min", "g_max")


def values_at_grid(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """(series..., t, value): each series' latest sample in (t - 5 min, t]."""
    spread = _spread(clean, bounds, F.col("us"), F.col("us") + LOOKBACK_US)
    return (spread.groupBy("metric", "labels", "instance", "job", "status", "t")
            .agg(F.max_by("value", "us").alias("value")))


def runs(points: DataFrame, group: list[str]) -> DataFrame:
    """Maximal runs of consecutive grid times per group: (group..., start, end, peak)."""
    day = F.floor(F.col("t") / F.lit(DAY_US))
    p = points.withColumn("_day", day)
    w = Window.partitionBy(*group, "_day").orderBy("t")
    p = p.withColumn("_island", (F.col("t") / F.lit(STEP_US)).cast("bigint") - F.row_number().over(w))
    segments = (p.groupBy(*group, "_day", "_island")
                .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.max("value").alias("peak")))
    w2 = Window.partitionBy(*group).orderBy("start")
    prev_end = F.lag("end").over(w2)
    segments = segments.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start") != prev_end + STEP_US), 1).otherwise(0))
    segments = segments.withColumn("_run", F.sum("_new").over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (segments.groupBy(*group, "_run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("peak").alias("peak"))
            .drop("_run"))


def alerts_of(points: DataFrame) -> DataFrame:
    """The alerts of all runs that last long enough, from the grid times at which a rule holds."""
    run_rows = runs(points, ["alert", *SERIES, "instance"])
    needed = F.create_map(*[F.lit(x) for alert, seconds in DURATIONS.items() for x in (alert, 1_000_000 * seconds)])
    fired = run_rows.withColumn("needed", needed[F.col("alert")]).where(F.col("end") - F.col("start") >= F.col("needed"))
    return fired.select(
        "alert", "instance",
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros(F.col("start") + F.col("needed")).alias("fired_at"),
        F.timestamp_micros("end").alias("ended_at"),
        F.col("peak").cast("double").alias("peak"))


def _points(rows: DataFrame, alert: str) -> DataFrame:
    """Grid times at which a rule holds, for a series or for an instance as a whole."""
    series = [F.col(name) if name in rows.columns else F.lit(None).cast("string").alias(name) for name in SERIES]
    return rows.select(F.lit(alert).alias("alert"), *series, "instance", "t", F.col("value").cast("double").alias("value"))


def _holds(value: Column, op: str, threshold: float) -> Column:
    return value == F.lit(threshold) if op == "==" else value > F.lit(threshold)


def sustained_breaches(samples: DataFrame) -> DataFrame:
    """Runs where a monitored series stays past its threshold for the rule's duration."""
    return alerts_of(sustained_points(samples))


def sustained_points(samples: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Grid times at which a monitored series is past its threshold.

    ``bounds`` fixes the evaluation grid (default: this table's own span).
    """
    clean = clean_samples(samples)
    grid = values_at_grid(clean, grid_bounds(samples) if bounds is None else bounds)
    parts = []
    for alert, metric, job, op, threshold, _ in SUSTAINED_RULES:
        g = grid.where(F.col("metric") == metric)
        if job is not None:
            g = g.where(F.col("job") == job)
        parts.append(_points(g.where(_holds(F.col("value"), op, threshold)), alert))
    return reduce(DataFrame.unionByName, parts)


def ratio_breaches(samples: DataFrame) -> DataFrame:
    """Runs where used / max memory per instance stays above the limit."""
    return alerts_of(ratio_points(samples))


def ratio_points(samples: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Grid times at which used / max memory of an instance is above the limit."""
    alert, used, maximum, limit, _ = RATIO_RULE
    clean = clean_samples(samples).where(F.col("metric").isin(used, maximum))
    grid = values_at_grid(clean, grid_bounds(samples) if bounds is None else bounds)
    per = (grid.groupBy("instance", "t")
           .agg(F.max(F.when(F.col("metric") == used, F.col("value"))).alias("u"),
                F.max(F.when(F.col("metric") == maximum, F.col("value"))).alias("m")))
    per = per.where(F.col("u").isNotNull() & F.col("m").isNotNull() & (F.col("m") != 0))
    pts = per.select("instance", "t", (F.col("u") / F.col("m")).alias("value")) \
             .where(F.col("value") > F.lit(limit))
    return _points(pts, alert)


def counter_increases(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """(series..., t, increase) over (t - 5 min, t], counting a drop as a counter reset.

    Consecutive pairs come from a window per (series, UTC day) plus the last
    sample of the previous day for each day's first sample; a pair further
    apart than the lookback never counts, so no earlier day matters.
    """
    key = ["metric", "labels"]
    c = clean.withColumn("_day", F.floor(F.col("us") / F.lit(DAY_US)))
    w = Window.partitionBy(*key, "_day").orderBy("us")
    c = c.withColumn("_prev", F.lag(F.struct("us", "value")).over(w))
    last = (c.groupBy(*key, "_day").agg(F.max_by(F.struct("us", "value"), "us").alias("_carry"))
            .withColumn("_day", F.col("_day") + 1))
    c = c.join(last, key + ["_day"], "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    pairs = c.where(F.col("_prev").isNotNull()).select(
        *key, "instance", "status", "us", F.col("_prev.us").alias("p_us"),
        F.when(F.col("value") >= F.col("_prev.value"), F.col("value") - F.col("_prev.value"))
        .otherwise(F.col("value")).alias("delta"))
    spread = _spread(pairs, bounds, F.col("us"), F.col("p_us") + LOOKBACK_US)
    return (spread.groupBy(*key, "instance", "status", "t")
            .agg(F.sum("delta").alias("increase")))


def error_rate_breaches(samples: DataFrame) -> DataFrame:
    """Runs where the 5xx share of API requests over 5 minutes stays above the limit."""
    return alerts_of(error_rate_points(samples))


def error_rate_points(samples: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Grid times at which the 5xx share of an instance's API requests is above the limit."""
    alert, metric, limit, _ = ERROR_RATE_RULE
    clean = clean_samples(samples).where(F.col("metric") == metric)
    inc = counter_increases(clean, grid_bounds(samples) if bounds is None else bounds)
    per = (inc.groupBy("instance", "t")
           .agg(F.sum(F.when(F.col("status").startswith("5"), F.col("increase")).otherwise(0.0))
                .alias("bad"),
                F.sum("increase").alias("all")))
    pts = (per.where(F.col("all") != 0)
           .select("instance", "t", (F.col("bad") / F.col("all")).alias("value"))
           .where(F.col("value") > F.lit(limit)))
    return _points(pts, alert)


def all_points(samples: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Grid times at which any of the six rules holds."""
    return (sustained_points(samples, bounds).unionByName(ratio_points(samples, bounds))
            .unionByName(error_rate_points(samples, bounds)))


def all_breaches(samples: DataFrame) -> DataFrame:
    """The six monitoring alerts together."""
    return alerts_of(all_points(samples))
