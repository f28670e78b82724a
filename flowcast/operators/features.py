"""Feature-table building blocks: holdout, calendar, neighbours, look-back and labels.

All of these work on the dense count tables, whose size is bounded by sites x
days x 96 whatever the number of flights, so their windows and joins stay
small even when the feeds are huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.movements import MOVEMENT_CTES
from flowcast.operators.series import CYCLE_COUNT_CTES, PREDICTED_COUNT_CTES
from flowcast.functions.times import (
    cycle_origin,
    day_of_week,
    floor_hour,
    horizon_interval,
    is_input_hour,
    minute_interval,
)

COUNT_COLUMNS = ["tfm_arrivals", "tbfm_arrivals", "combined_arrivals"]

#: The 22 model features, in their fixed order.
FEATURES = [
    "tfm_arrivals",
    "tbfm_arrivals",
    "combined_arrivals",
    "day_of_week",
    "floor_hour",
    "interval",
    "next_tfm_arrivals",
    "prev_tfm_arrivals",
    "next_tbfm_arrivals",
    "prev_tbfm_arrivals",
    "next_combined_arrivals",
    "prev_combined_arrivals",
    "floor_num_departures_1",
    "floor_num_departures_2",
    "floor_num_departures_3",
    "floor_num_departures_4",
    "floor_num_arrivals_1",
    "floor_num_arrivals_2",
    "floor_num_arrivals_3",
    "floor_num_arrivals_4",
    "total_floor_arrivals",
    "total_floor_departures",
]
LABEL = "actual_num_arrivals"
FEATURE_TABLE_COLUMNS = ["site", "split", "bucket", *FEATURES, LABEL]


def held_out_buckets(requests: DataFrame) -> DataFrame:
    """Distinct requested buckets over all sites (unknown sites included)."""
    return requests.filter(F.col("bucket").isNotNull()).select("bucket").distinct()


def holdout_split(counts: DataFrame, requests: DataFrame, holdout: str = "bucket") -> DataFrame:
    """Sets ``split`` to 'test' for buckets any request names, at any site, else 'train'.

    ``holdout='date'`` also drops unrequested rows on any requested date, so
    training never sees a test day.  The held-out set is at most one row per
    requested bucket; the planner broadcasts it when its measured size allows
    and falls back to a shuffle join otherwise.
    """
    if holdout not in ("bucket", "date"):
        raise ValueError("holdout must be 'bucket' or 'date'")
    held = held_out_buckets(requests).withColumn("_held", F.lit(True))
    out = counts.join(held, "bucket", "left").withColumn(
        "split", F.when(F.col("_held"), F.lit("test")).otherwise(F.lit("train"))
    )
    if holdout == "date":
        days = held.select(F.to_date("bucket").alias("_day")).distinct().withColumn("_held_day", F.lit(True))
        out = out.join(days, F.to_date(out["bucket"]) == days["_day"], "left").filter(
            F.col("_held").isNotNull() | F.col("_held_day").isNull()
        )
    return out.select("site", "bucket", "split", *COUNT_COLUMNS)


def calendar_features(rows: DataFrame) -> DataFrame:
    """Weekday (Monday 0), origin hour, position 0-11 in the cycle, and the origin itself."""
    h = F.hour("bucket")
    return (
        rows.withColumn("day_of_week", day_of_week(F.col("bucket")))
        .withColumn("floor_hour", floor_hour(h))
        .withColumn("interval", horizon_interval(F.col("bucket")))
        .withColumn("origin", cycle_origin(F.col("bucket")))
    )


def neighbour_shifts(rows: DataFrame, neighbours: str = "filtered") -> DataFrame:
    """Adds ``next_*`` and ``prev_*`` of the three predicted counts.

    ``neighbours='filtered'`` (default): per (site, split) in bucket order, the
    next value is taken among rows with interval != 11 (null at interval 11)
    and the previous among rows with interval != 0 (null at interval 0), so
    shifts cross cycles and jump held-out gaps.
    ``neighbours='cycle'``: plain lead and lag within one (site, split, origin).
    """
    # One shuffle by (site, split) serves every window below: each window's partition
    # keys extend (site, split), so only the sort differs between them.
    rows = rows.repartition("site", "split")
    if neighbours == "filtered":
        nxt = Window.partitionBy("site", "split", F.col("interval") == 11).orderBy("bucket")
        prv = Window.partitionBy("site", "split", F.col("interval") == 0).orderBy("bucket")
        out = rows
        for c in COUNT_COLUMNS:
            out = out.withColumn(
                f"next_{c}", F.when(F.col("interval") != 11, F.lead(c).over(nxt))
            ).withColumn(f"prev_{c}", F.when(F.col("interval") != 0, F.lag(c).over(prv)))
        return out
    if neighbours == "cycle":
        w = Window.partitionBy("site", "split", "origin").orderBy("bucket")
        out = rows
        for c in COUNT_COLUMNS:
            out = out.withColumn(f"next_{c}", F.lead(c).over(w)).withColumn(f"prev_{c}", F.lag(c).over(w))
        return out
    raise ValueError("neighbours must be 'filtered' or 'cycle'")


SHIFT_COLUMNS = [f"{d}_{c}" for c in COUNT_COLUMNS for d in ("next", "prev")]
LOOKBACK_COLUMNS = (
    [f"floor_num_arrivals_{i}" for i in range(1, 5)]
    + [f"floor_num_departures_{i}" for i in range(1, 5)]
    + ["total_floor_arrivals", "total_floor_departures"]
)


def input_hour_pivot(actual: DataFrame) -> DataFrame:
    """One row per (site, split, origin): the input hour's four arrival and departure counts.

    Anchor 1 is the oldest quarter (origin - 60 min).  A missing anchor (outside
    the series' span) stays null; a total is null only when all four are.
    """
    lb = actual.filter(is_input_hour(F.hour("bucket"))).select(
        "site",
        "split",
        "kind",
        "n",
        F.timestamp_add("HOUR", F.lit(1), F.date_trunc("hour", "bucket")).alias("origin"),
        (minute_interval(F.col("bucket")) + 1).alias("anchor"),
    )
    aggs = []
    for kind, name in (("arrival", "arrivals"), ("departure", "departures")):
        for i in range(1, 5):
            aggs.append(
                F.max(F.when((F.col("kind") == kind) & (F.col("anchor") == i), F.col("n"))).alias(
                    f"floor_num_{name}_{i}"
                )
            )
        aggs.append(F.sum(F.when(F.col("kind") == kind, F.col("n"))).cast("bigint").alias(f"total_floor_{name}"))
    return lb.groupBy("site", "split", "origin").agg(*aggs)


def lookback_features(rows: DataFrame, actual: DataFrame) -> DataFrame:
    """Attaches the input-hour counts of the same site and split to each target row."""
    return rows.join(input_hour_pivot(actual), ["site", "split", "origin"], "left")


def attach_labels(rows: DataFrame, actual: DataFrame) -> DataFrame:
    """Adds ``actual_num_arrivals`` to train rows: the train arrival count of the bucket.

    Null outside the arrival series' span and on every test row; 0 inside the
    span stays 0.
    """
    labels = actual.filter((F.col("split") == "train") & (F.col("kind") == "arrival")).select(
        "site", "split", "bucket", F.col("n").alias(LABEL)
    )
    return rows.join(labels, ["site", "split", "bucket"], "left")


def training_labels(holdout_rows: DataFrame, actual: DataFrame) -> DataFrame:
    """Train rows that have a label, with the label."""
    labels = actual.filter((F.col("split") == "train") & (F.col("kind") == "arrival")).select(
        "site", "bucket", F.col("n").alias(LABEL)
    )
    return holdout_rows.filter(F.col("split") == "train").join(labels, ["site", "bucket"]).select(
        "site", "bucket", LABEL
    )


def actual_features(actual: DataFrame) -> DataFrame:
    """Label and look-back columns keyed by (site, split, bucket), from one pass over the actual counts.

    Each input-hour count is spread by a single generator to the twelve target
    buckets of its cycle (as look-back anchor 1-4), and each train arrival
    count also labels its own bucket; one aggregation then gathers both, so
    the movement branch is evaluated once and joined once.
    """
    is_anchor = is_input_hour(F.hour("bucket"))
    origin = F.timestamp_add("HOUR", F.lit(1), F.date_trunc("hour", "bucket"))
    anchor = minute_interval(F.col("bucket")) + 1
    label = F.struct(
        F.lit("label").alias("role"),
        F.col("bucket").alias("target"),
        F.lit(0).alias("anchor"),
        ((F.col("kind") == "arrival") & (F.col("split") == "train")).alias("keep"),
    )
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(11)),
        lambda i: F.struct(
            F.lit("lookback").alias("role"),
            F.timestamp_add("MINUTE", i * 15, origin).alias("target"),
            anchor.alias("anchor"),
            is_anchor.alias("keep"),
        ),
    )
    is_label = (F.col("kind") == "arrival") & (F.col("split") == "train")
    kept = F.filter(F.concat(F.array(label), spread), lambda e: e["keep"])
    entries = actual.filter(is_anchor | is_label).select("site", "split", "kind", "n", F.explode(kept).alias("e"))
    role, kind, slot = F.col("e.role"), F.col("kind"), F.col("e.anchor")
    aggs = [F.max(F.when(role == "label", F.col("n"))).alias(LABEL)]
    for k, name in (("arrival", "arrivals"), ("departure", "departures")):
        lb = (role == "lookback") & (kind == k)
        aggs += [F.max(F.when(lb & (slot == i), F.col("n"))).alias(f"floor_num_{name}_{i}") for i in range(1, 5)]
        aggs.append(F.sum(F.when(lb, F.col("n"))).cast("bigint").alias(f"total_floor_{name}"))
    return entries.groupBy("site", "split", F.col("e.target").alias("bucket")).agg(*aggs)


def build_feature_table(
    counts: DataFrame,
    requests: DataFrame,
    actual: DataFrame,
    holdout: str = "bucket",
    neighbours: str = "filtered",
) -> DataFrame:
    """The 22-feature table per (site, split, bucket), with the label on train rows.

    ``counts`` are dense predicted counts, ``requests`` decoded requests and
    ``actual`` dense actual counts per (site, split, kind).  Nulls stay null.
    """
    rows = calendar_features(holdout_split(counts, requests, holdout=holdout))
    rows = neighbour_shifts(rows, neighbours=neighbours)
    rows = rows.join(actual_features(actual), ["site", "split", "bucket"], "left")
    return rows.select(*FEATURE_TABLE_COLUMNS, "origin")


def no_data_buckets(features: DataFrame) -> DataFrame:
    """Test rows whose input hour lies outside both movement spans: forecast forced to 0."""
    return features.filter(
        (F.col("split") == "test")
        & F.col("total_floor_arrivals").isNull()
        & F.col("total_floor_departures").isNull()
    ).select("site", "bucket", "origin")


def split_statistics(holdout_rows: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each predicted count per site and split."""
    long = holdout_rows.select(
        "site",
        "split",
        F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("x")) for c in COUNT_COLUMNS])).alias(
            "e"
        ),
    ).select("site", "split", "e.series", "e.x")
    return long.groupBy("site", "split", "series").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("x").cast("double")).alias("mean"),
        F.stddev_samp(F.col("x").cast("double")).alias("stddev"),
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---


def _lookback_joins() -> tuple[str, str]:
    cols, joins = [], []
    for kind, name in (("arrival", "arrivals"), ("departure", "departures")):
        for i in range(1, 5):
            a = f"{name[0]}{i}"
            cols.append(f"{a}.n AS floor_num_{name}_{i}")
            joins.append(
                f"LEFT JOIN actual_counts {a} ON {a}.site = c.site AND {a}.split = c.split AND {a}.kind = '{kind}' "
                f"AND {a}.bucket = c.origin - INTERVAL {(5 - i) * 15} MINUTE"
            )
    return ",\n         ".join(cols), "\n  ".join(joins)


_LB_COLS, _LB_JOINS = _lookback_joins()


def _null_aware_total(name: str) -> str:
    parts = [f"floor_num_{name}_{i}" for i in range(1, 5)]
    all_null = " AND ".join(f"{p} IS NULL" for p in parts)
    total = " + ".join(f"coalesce({p}, 0)" for p in parts)
    return f"CASE WHEN {all_null} THEN NULL ELSE CAST({total} AS BIGINT) END"


def _shift(direction: str, c: str) -> str:
    if direction == "next":
        return (
            f'CASE WHEN "interval" <> 11 THEN lead({c}) OVER (PARTITION BY site, split, "interval" = 11 '
            f"ORDER BY bucket) END AS next_{c}"
        )
    return (
        f'CASE WHEN "interval" <> 0 THEN lag({c}) OVER (PARTITION BY site, split, "interval" = 0 '
        f"ORDER BY bucket) END AS prev_{c}"
    )


def _cycle_shift(direction: str, c: str) -> str:
    fn = "lead" if direction == "next" else "lag"
    return f"{fn}({c}) OVER (PARTITION BY site, split, origin ORDER BY bucket) AS {direction}_{c}"


def feature_ctes(honest: bool = False) -> str:
    """Decoded requests, holdout, calendar, neighbours, look-back and labels, on top of the count CTEs.

    ``honest`` switches to per-cycle counts, the date holdout and neighbours within the cycle.
    """
    shift = _cycle_shift if honest else _shift
    shifts = ",\n         ".join(shift(d, c) for c in COUNT_COLUMNS for d in ("next", "prev"))
    counts_ctes, counts = (CYCLE_COUNT_CTES, "predicted_counts_cycle") if honest else (PREDICTED_COUNT_CTES, "predicted_counts")
    date_rule = (
        "WHERE h.bucket IS NOT NULL OR CAST(p.bucket AS DATE) NOT IN (SELECT DISTINCT CAST(bucket AS DATE) FROM held)"
        if honest
        else ""
    )
    return f"""{counts_ctes},
{MOVEMENT_CTES},
decoded_requests AS (
  SELECT id, split_part(id, '_', 1) AS site,
         try_strptime(split_part(id, '_', 2) || '_' || split_part(id, '_', 3), '%y%m%d_%H%M') AS origin,
         TRY_CAST(split_part(id, '_', 4) AS INTEGER) AS horizon_min,
         try_strptime(split_part(id, '_', 2) || '_' || split_part(id, '_', 3), '%y%m%d_%H%M')
           + (TRY_CAST(split_part(id, '_', 4) AS INTEGER) - 15) * INTERVAL 1 MINUTE AS bucket,
         value
  FROM request_template),
held AS (SELECT DISTINCT bucket FROM decoded_requests WHERE bucket IS NOT NULL),
holdout_split AS (
  SELECT p.site, p.bucket, CASE WHEN h.bucket IS NOT NULL THEN 'test' ELSE 'train' END AS split,
         p.tfm_arrivals, p.tbfm_arrivals, p.combined_arrivals
  FROM {counts} p LEFT JOIN held h ON p.bucket = h.bucket
  {date_rule}),
calendar AS (
  SELECT *, CAST(isodow(bucket) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN hour(bucket) = 0 THEN 21 ELSE 1 + 4 * ((hour(bucket) - 1) // 4) END AS INTEGER) AS floor_hour
  FROM holdout_split),
calendar2 AS (
  SELECT *, CAST(4 * (hour(bucket) - floor_hour) + minute(bucket) // 15 AS INTEGER) AS "interval",
         CAST(CAST(bucket AS DATE) AS TIMESTAMP) + floor_hour * INTERVAL 1 HOUR AS origin
  FROM calendar),
shifted AS (
  SELECT *,
         {shifts}
  FROM calendar2),
lookback AS (
  SELECT c.*,
         {_LB_COLS}
  FROM shifted c
  {_LB_JOINS}),
feature_table AS (
  SELECT l.site, l.split, l.bucket, tfm_arrivals, tbfm_arrivals, combined_arrivals, day_of_week, floor_hour, "interval",
         next_tfm_arrivals, prev_tfm_arrivals, next_tbfm_arrivals, prev_tbfm_arrivals,
         next_combined_arrivals, prev_combined_arrivals,
         floor_num_departures_1, floor_num_departures_2, floor_num_departures_3, floor_num_departures_4,
         floor_num_arrivals_1, floor_num_arrivals_2, floor_num_arrivals_3, floor_num_arrivals_4,
         {_null_aware_total('arrivals')} AS total_floor_arrivals,
         {_null_aware_total('departures')} AS total_floor_departures,
         y.n AS actual_num_arrivals, l.origin
  FROM lookback l
  LEFT JOIN actual_counts y ON l.split = 'train' AND y.split = 'train' AND y.kind = 'arrival'
    AND y.site = l.site AND y.bucket = l.bucket)"""


FEATURE_CTES = feature_ctes()
HONEST_FEATURE_CTES = feature_ctes(honest=True)

HOLDOUT_SPLIT_SQL = f"WITH {FEATURE_CTES} SELECT * FROM holdout_split"
CALENDAR_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT site, split, bucket, day_of_week, floor_hour, "interval", origin FROM calendar2"""
NEIGHBOUR_SHIFTS_SQL = f"""WITH {FEATURE_CTES}
SELECT site, split, bucket, next_tfm_arrivals, prev_tfm_arrivals, next_tbfm_arrivals, prev_tbfm_arrivals,
       next_combined_arrivals, prev_combined_arrivals FROM feature_table"""
LOOKBACK_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT site, split, bucket, floor_num_arrivals_1, floor_num_arrivals_2, floor_num_arrivals_3, floor_num_arrivals_4,
       floor_num_departures_1, floor_num_departures_2, floor_num_departures_3, floor_num_departures_4,
       total_floor_arrivals, total_floor_departures FROM feature_table"""
TRAINING_LABELS_SQL = f"""WITH {FEATURE_CTES}
SELECT site, bucket, actual_num_arrivals FROM feature_table WHERE split = 'train' AND actual_num_arrivals IS NOT NULL"""
FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * EXCLUDE (origin) FROM feature_table"
NO_DATA_BUCKETS_SQL = f"""WITH {FEATURE_CTES}
SELECT site, bucket, origin FROM feature_table
WHERE split = 'test' AND total_floor_arrivals IS NULL AND total_floor_departures IS NULL"""
SPLIT_STATISTICS_SQL = f"""WITH {FEATURE_CTES},
long AS (
  SELECT site, split, 'tfm_arrivals' AS series, tfm_arrivals AS x FROM holdout_split
  UNION ALL SELECT site, split, 'tbfm_arrivals', tbfm_arrivals FROM holdout_split
  UNION ALL SELECT site, split, 'combined_arrivals', combined_arrivals FROM holdout_split)
SELECT site, split, series, count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS stddev FROM long GROUP BY ALL"""

HOLDOUT_BY_DATE_SQL = f"""WITH {FEATURE_CTES},
held_days AS (SELECT DISTINCT CAST(bucket AS DATE) AS d FROM held)
SELECT * FROM holdout_split
WHERE split = 'test' OR CAST(bucket AS DATE) NOT IN (SELECT d FROM held_days)"""

NEIGHBOUR_SHIFTS_CYCLE_SQL = f"""WITH {FEATURE_CTES}
SELECT site, split, bucket,
       lead(tfm_arrivals) OVER w AS next_tfm_arrivals, lag(tfm_arrivals) OVER w AS prev_tfm_arrivals,
       lead(tbfm_arrivals) OVER w AS next_tbfm_arrivals, lag(tbfm_arrivals) OVER w AS prev_tbfm_arrivals,
       lead(combined_arrivals) OVER w AS next_combined_arrivals, lag(combined_arrivals) OVER w AS prev_combined_arrivals
FROM calendar2 WINDOW w AS (PARTITION BY site, split, origin ORDER BY bucket)"""

FEATURE_TABLE_HONEST_SQL = f"WITH {HONEST_FEATURE_CTES} SELECT * EXCLUDE (origin) FROM feature_table"
