"""Gold marts: the report tables behind dashboards, over the fact or the star join.

Every function takes DataFrames and returns a DataFrame plan; nothing is
collected.  Aggregations are plain ``groupBy`` with partial (map-side)
aggregation, so a hot key (one zone holds a tenth of all trips) is collapsed
before the shuffle.  Windows only ever run over already-aggregated tables
whose size is bounded by calendar and zone counts, not by trip counts.
Money is summed exactly to the cent as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.columns import cents, cents_sum
from stratalake.operators.stats import exact_median, max_consecutive_gap


def trips_by_borough_weekday_payment(star_rows: DataFrame) -> DataFrame:
    """Trips, revenue and tips by pickup borough, weekday and payment type."""
    return (star_rows.groupBy("pickup_borough", "weekday_name", "payment_name")
            .agg(F.count(F.lit(1)).alias("trips"),
                 cents_sum("total_amount").alias("revenue"),
                 cents_sum("tip_amount").alias("tips")))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per batch month: trips, revenue, tips and average fare, distance and duration."""
    return (fact.groupBy("batch_year", "batch_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 cents_sum("total_amount").alias("revenue"),
                 cents_sum("tip_amount").alias("tips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("trip_duration").alias("avg_duration")))


def top_pickup_zones(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most trips, with names and revenue.

    The fact is aggregated per zone first; only the ``k`` winners are joined
    to the dimension for their labels.
    """
    per_zone = (fact.groupBy("pickup_locationId")
                .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue")))
    order = [F.col("trips").desc(), F.col("pickup_locationId").asc()]
    top = per_zone.orderBy(*order).limit(k)
    labels = (dim_location.select(F.col("locationId").alias("pickup_locationId"),
                                                    "borough", "zone")
                                .dropDuplicates(["pickup_locationId"]))
    return (top.join(labels, "pickup_locationId", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "pickup_locationId", "borough", "zone", "trips", "revenue"))


def top_zone_pairs(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ordered (pickup, drop-off) zone pairs."""
    pairs = (fact.groupBy("pickup_locationId", "dropoff_locationId")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.avg("trip_duration").alias("avg_duration"),
                  F.avg("fare_amount").alias("avg_fare")))
    order = [F.col("trips").desc(), F.col("pickup_locationId").asc(), F.col("dropoff_locationId").asc()]
    return (pairs.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "pickup_locationId", "dropoff_locationId", "trips", "avg_duration", "avg_fare"))


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean duration per weekday and hour, and trips per calendar day of that weekday."""
    cells = (fact.groupBy("pickup_weekday", "pickup_hour")
             .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("avg_duration")))
    days = (fact.select(F.to_date("pickup_datetime").alias("d")).distinct()
            .groupBy(F.dayofweek("d").alias("pickup_weekday")).agg(F.count(F.lit(1)).alias("n_days")))
    return (cells.join(F.broadcast(days), "pickup_weekday", "left")
            .select("pickup_weekday", "pickup_hour", "trips", "avg_duration",
                    (F.col("trips") / F.col("n_days")).alias("avg_trips_per_day")))


def tip_rate_by_borough(star_rows: DataFrame) -> DataFrame:
    """How card-paying riders tip, by pickup borough (cash tips are not recorded)."""
    card = star_rows.where(F.col("payment_type") == 1)
    return (card.groupBy("pickup_borough")
            .agg(F.count(F.lit(1)).alias("card_trips"),
                 F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tipped_share"),
                 (cents_sum("tip_amount") / cents_sum("fare_amount")).alias("tip_rate")))


def airport_trips_monthly(star_rows: DataFrame) -> DataFrame:
    """Trips from, to, or both from and to airport zones, per batch month."""
    frm = F.coalesce(F.col("pickup_service_zone") == "Airports", F.lit(False))
    to = F.coalesce(F.col("dropoff_service_zone") == "Airports", F.lit(False))
    direction = (F.when(frm & to, "both").when(frm, "from").when(to, "to"))
    return (star_rows.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .groupBy("batch_year", "batch_month", "direction")
            .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


def speed_by_hour(fact: DataFrame) -> DataFrame:
    """Distance-weighted speed and the exact median duration per pickup hour."""
    speed = (fact.groupBy("pickup_hour")
             .agg(F.count(F.lit(1)).alias("trips"),
                  (F.sum("trip_distance") / (F.sum("trip_duration") / 60.0)).alias("mph")))
    median = exact_median(fact, ["pickup_hour"], "trip_duration", "median_minutes")
    return speed.join(median, "pickup_hour").select("pickup_hour", "trips", "mph", "median_minutes")


def inter_borough_flows(star_rows: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs, with each cell's share of its pickup borough."""
    cells = (star_rows.groupBy("pickup_borough", "dropoff_borough")
             .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue")))
    return cells.select("pickup_borough", "dropoff_borough", "trips",
                        (F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough")))
                        .alias("share"), "revenue")


def trip_key_collisions(fact: DataFrame) -> DataFrame:
    """Trip keys held by more than one fact row: plain copies or real collisions.

    Exact copies are collapsed first (partial aggregation), so a key repeated
    many times costs little in the second aggregation.
    """
    copies = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("trip_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .select("trip_id", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("collision")))


def off_month_trips(fact: DataFrame) -> DataFrame:
    """Fact rows whose pickup month differs from their batch month, per batch and pickup month."""
    off = (F.col("pickup_year") != F.col("batch_year")) | (F.col("pickup_month") != F.col("batch_month"))
    return (fact.where(off).groupBy("batch_year", "batch_month", "pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trips")))


def unknown_zone_trips(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per batch, trips with an end in the unknown / outside zones or in an id with no zone row."""
    known = (
        dim_location.where(~F.col("borough").isin("Unknown", "N/A") | F.col("borough").isNull())
        .select("locationId").distinct())
    flags = (fact
             .join(known.select(F.col("locationId").alias("pickup_locationId"), F.lit(True).alias("pk")),
                   "pickup_locationId", "left")
             .join(known.select(F.col("locationId").alias("dropoff_locationId"), F.lit(True).alias("dk")),
                   "dropoff_locationId", "left"))
    pu = F.col("pk").isNull()
    do = F.col("dk").isNull()
    return (flags.groupBy("batch_year", "batch_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(pu).alias("unknown_pickup"),
                 F.count_if(do).alias("unknown_dropoff"), F.count_if(pu | do).alias("unknown_any")))


def approx_distinct_trip_ids(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct trip keys per batch (HyperLogLog++, mergeable)."""
    return (fact.groupBy("batch_year", "batch_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("trip_id", rsd).alias("distinct_trip_ids_est")))


def approx_trip_quantiles(star_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of duration and total per pickup borough.

    ``percentile_approx`` merges fixed-size sketches, so a borough holding a
    large share of trips never has its values gathered in one place.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    out = (star_rows.groupBy("pickup_borough")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.percentile_approx("trip_duration", qs, accuracy).alias("d"),
                F.percentile_approx("total_amount", qs, accuracy).alias("t")))
    return out.select("pickup_borough", "trips",
                      F.col("d")[0].alias("duration_p50"), F.col("d")[1].alias("duration_p90"),
                      F.col("d")[2].alias("duration_p99"), F.col("t")[0].alias("total_p50"),
                      F.col("t")[1].alias("total_p90"), F.col("t")[2].alias("total_p99"))


STRATIFIED_SAMPLE_COLUMNS = ["trip_id", "pickup_datetime", "pickup_borough", "pickup_locationId",
                             "dropoff_locationId", "payment_type", "trip_distance", "trip_duration",
                             "total_amount", "batch_year", "batch_month"]


def stratified_trip_sample(star_rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with the same probability in every pickup borough.

    The draw is a hash of the seed and the row's values, so each stratum keeps
    its share within binomial error, without counts or a shuffle, and the same
    seed gives the same rows however the input is split.  Rows that agree in
    every column stay or go together, so exact copies need a column that tells
    them apart.
    """
    draw = F.xxhash64(F.lit(seed), *star_rows.columns) / 2.0 ** 64 + 0.5
    return star_rows.where(draw < fraction).select(*STRATIFIED_SAMPLE_COLUMNS)


def daily_trips_rolling(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips and revenue with the trailing ``days``-day average of trips.

    The trailing sum is computed by sending each day's count to the ``days``
    dates it contributes to and summing per date, which stays a distributed
    aggregation (no window over the whole table in one task).  Days with no
    trips add zero.
    """
    daily = (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue")))
    spread = (daily.select("pickup_date", "trips",
                           F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
              .select(F.date_add("pickup_date", F.col("k")).alias("pickup_date"), "trips")
              .groupBy("pickup_date").agg(F.sum("trips").alias("trips_window")))
    return (daily.join(spread, "pickup_date", "left")
            .select("pickup_date", "trips", "revenue", (F.col("trips_window") / float(days)).alias("trips_7d_avg")))


def borough_month_growth(star_rows: DataFrame) -> DataFrame:
    """Month-over-month change in trips per pickup borough across batches."""
    cur = star_rows.groupBy("pickup_borough", "batch_year", "batch_month").agg(F.count(F.lit(1)).alias("trips"))
    month_index = F.col("batch_year") * 12 + F.col("batch_month") - 1
    cur = cur.withColumn("m", month_index)
    prev = cur.select(F.col("pickup_borough").alias("pb"), (F.col("m") + 1).alias("pm"),
                      F.col("trips").alias("prev_trips"))
    joined = cur.join(prev, F.col("pickup_borough").eqNullSafe(F.col("pb")) & (F.col("m") == F.col("pm")), "left")
    return joined.select("pickup_borough", "batch_year", "batch_month", "trips", "prev_trips",
                         (F.col("trips") / F.col("prev_trips") - 1).alias("growth"))


def zone_rank_in_borough(star_rows: DataFrame) -> DataFrame:
    """Pickup zones ranked by revenue within their borough (dense rank), with revenue share."""
    per_zone = (star_rows.groupBy("pickup_locationId")
                .agg(F.first("pickup_borough").alias("pickup_borough"),
                     F.first("pickup_zone").alias("pickup_zone"),
                     F.count(F.lit(1)).alias("trips"),
                     F.sum(cents("total_amount")).alias("rev")))
    w = Window.partitionBy("pickup_borough")
    return per_zone.select(
        "pickup_borough", "pickup_locationId", "pickup_zone", "trips",
        F.col("rev").cast("double").alias("revenue"),
        F.dense_rank().over(w.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank"),
        (F.col("rev").cast("double") / F.sum("rev").over(w).cast("double")).alias("share"))


def cumulative_daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup date within each batch, and its running total over the batch's dates."""
    daily = (fact.groupBy("batch_year", "batch_month", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.sum(cents("total_amount")).alias("rev")))
    w = (Window.partitionBy("batch_year", "batch_month").orderBy("pickup_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("batch_year", "batch_month", "pickup_date",
                        F.col("rev").cast("double").alias("day_revenue"),
                        F.sum("rev").over(w).cast("double").alias("running_revenue"))


def fare_per_mile_outliers(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies more than ``threshold`` standard deviations above their zone's mean."""
    fpm = fact.withColumn("fare_per_mile", F.col("fare_amount") / F.col("trip_distance"))
    stats = (fpm.groupBy("pickup_locationId")
             .agg(F.avg("fare_per_mile").alias("zone_mean"), F.stddev_pop("fare_per_mile").alias("zone_std"),
                  F.count(F.lit(1)).alias("n"))
             .where((F.col("n") > 1) & (F.col("zone_std") > 0)))
    z = (F.col("fare_per_mile") - F.col("zone_mean")) / F.col("zone_std")
    return (fpm.join(stats, "pickup_locationId")
            .withColumn("z", z).where(F.col("z") > threshold)
            .select("trip_id", "pickup_locationId", "pickup_datetime", "fare_amount", "trip_distance",
                    "fare_per_mile", "zone_mean", "zone_std", "z"))


def trip_duration_histogram(fact: DataFrame, width: int = 5, cap: int = 120) -> DataFrame:
    """Trips per ``width``-minute duration bucket per batch, the last bucket open-ended at ``cap``."""
    bucket = F.least((F.floor(F.col("trip_duration") / width) * width), F.lit(cap)).cast("int")
    cells = fact.groupBy("batch_year", "batch_month", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("batch_year", "batch_month")
    return cells.select("batch_year", "batch_month", "bucket_start", "trips",
                        (F.col("trips") / F.sum("trips").over(w)).alias("share"))


def zone_hour_peak(fact: DataFrame) -> DataFrame:
    """Per pickup zone, its busiest hour of day (ties: earliest) and that hour's share."""
    cells = fact.groupBy("pickup_locationId", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), F.negative("pickup_hour").alias("neg_hour")))
    out = cells.groupBy("pickup_locationId").agg(best.alias("b"), F.sum("n").alias("zone_trips"))
    return out.select("pickup_locationId", F.negative("b.neg_hour").cast("int").alias("peak_hour"),
                      F.col("b.n").alias("peak_trips"), "zone_trips",
                      (F.col("b.n") / F.col("zone_trips")).alias("peak_share"))


def borough_zone_rollup(star_rows: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone, with borough subtotals and a grand total."""
    out = (star_rows.rollup("pickup_borough", "pickup_locationId")
           .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue"),
                F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("total")
    return out.select(level.alias("level"), "pickup_borough", "pickup_locationId", "trips", "revenue")


def payment_weekday_cube(star_rows: DataFrame) -> DataFrame:
    """Trips and mean total for every grouping of payment type and weekday."""
    out = (star_rows.cube("payment_name", "weekday_name")
           .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "both").when(F.col("gid") == 1, "payment")
             .when(F.col("gid") == 2, "weekday").otherwise("none"))
    return out.select(level.alias("grouping_level"), "payment_name", "weekday_name", "trips", "avg_total")


def vendor_share_by_month(fact: DataFrame) -> DataFrame:
    """Each vendor's trips, revenue and share of trips per batch."""
    cells = (fact.groupBy("batch_year", "batch_month", "vendor_id")
             .agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("revenue")))
    w = Window.partitionBy("batch_year", "batch_month")
    return cells.select("batch_year", "batch_month", "vendor_id", "trips", "revenue",
                        (F.col("trips") / F.sum("trips").over(w)).alias("trip_share"))


PAYMENT_PIVOT = [(1, "card"), (2, "cash"), (3, "no_charge"), (4, "dispute"), (5, "unknown")]


def payment_mix_pivot(star_rows: DataFrame) -> DataFrame:
    """One row per pickup borough with a trip count column per payment type."""
    wide = star_rows.groupBy("pickup_borough").pivot("payment_type", [k for k, _ in PAYMENT_PIVOT]).count()
    cols = [F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(name) for k, name in PAYMENT_PIVOT]
    out = wide.select("pickup_borough", *cols)
    return out.withColumn("total", sum((F.col(name) for _, name in PAYMENT_PIVOT), F.lit(0)).cast("bigint"))


def zone_idle_gaps(fact: DataFrame) -> DataFrame:
    """Longest wait in minutes between consecutive pickups per zone and calendar day."""
    rows = fact.select("pickup_locationId", F.to_date("pickup_datetime").alias("pickup_date"),
                       "pickup_datetime")
    gaps = max_consecutive_gap(rows, ["pickup_locationId", "pickup_date"], "pickup_datetime")
    return (gaps.where(F.col("n") >= 2)
            .select("pickup_locationId", "pickup_date", F.col("n").alias("pickups"),
                    (F.col("max_gap_seconds") / 60.0).alias("max_gap_minutes")))


def zone_pair_travel_time_trend(fact: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Monthly median travel time of frequent ordered zone pairs, next to that of the month before.

    A pair is frequent when it has at least ``least_share`` of all fact rows.
    ``ratio`` above 1 means slower; it is null after a month without trips.
    """
    pair, batch = ["pickup_locationId", "dropoff_locationId"], ["batch_year", "batch_month"]
    # one row per pair, so this window is bounded by the number of zones
    counts = fact.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy()))
    rows = fact.join(counts.where(F.col("n") / F.col("all") >= least_share).select(*pair), pair, "left_semi")
    months = (rows.groupBy(*pair, *batch).agg(F.count(F.lit(1)).alias("trips"))
              .join(exact_median(rows, [*pair, *batch], "trip_duration", "median_minutes"), [*pair, *batch])
              .withColumn("m", F.col("batch_year") * 12 + F.col("batch_month")))
    w = Window.partitionBy(*pair).orderBy("m")
    before = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("median_minutes").over(w))
    return (months.withColumn("prev_median_minutes", before)
            .select(*pair, *batch, "trips", "median_minutes", "prev_median_minutes",
                    (F.col("median_minutes") / F.col("prev_median_minutes")).alias("ratio")))


def trips_under_way_daily(fact: DataFrame) -> DataFrame:
    """Per day, the most trips under way at one moment, the first second of that, and the hours driven.

    A trip counts on every date that it touches, from its start (cut to the
    second) up to but not including its end.  Starts and ends are summed per
    second first, so a day is ordered as at most 86,400 rows.
    """
    day, d = 86_400, F.col("d")
    start = F.unix_timestamp("pickup_datetime")
    parts = (fact.select(start.alias("s"), (start + F.round(F.col("trip_duration") * 60).cast("bigint")).alias("e"))
             .select("s", "e", F.explode(F.sequence(F.floor(F.col("s") / day), F.floor((F.col("e") - 1) / day))).alias("d"))
             .select("d", F.greatest("s", d * day).alias("begin"), F.least("e", (d + 1) * day).alias("end")))
    changes = (parts.select("d", F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")),
                                                  F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))))
               .where(F.col("at") < (d + 1) * day).groupBy("d", "at").agg(F.sum("n").alias("n")))
    level = changes.select("d", "at", F.sum("n").over(Window.partitionBy("d").orderBy("at")).alias("level"))
    peak = level.groupBy("d").agg(F.max(F.struct("level", F.negative("at").alias("neg_at"))).alias("p"))
    hours = parts.groupBy("d").agg((F.sum(F.col("end") - F.col("begin")) / 3600).alias("trip_hours"))
    return (hours.join(peak, "d")
            .select(F.date_from_unix_date(d.cast("int")).alias("trip_date"), F.col("p.level").alias("peak_trips"),
                    F.timestamp_seconds(F.negative("p.neg_at")).alias("peak_at"), "trip_hours"))
