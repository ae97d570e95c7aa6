"""Data-quality checks of the logs, the lookup, the requests and the cube.

Each check is a DataFrame of findings; an empty result means the input keeps
the rule. All of them are grouped aggregates or equi-joins, so they scale
with the logs like the fact build itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast, digits_to_int, is_blank, is_digits
from armlift.operators import cleaning, facts, metrics

# The experiment registry is broadcast only below this many rows.
REGISTRY_BROADCAST_MAX_ROWS = 1_000_000
_DAY_MICROS = 86_400_000_000


def late_arrivals(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per log and whole days between the start of their day (UTC) and their landing.

    ``logs`` maps a log name to its rows; the day column is ``day`` or, for
    order lines, ``creation_day``. Replayed copies count; negative lags stay.
    """
    parts = []
    for name, df in logs.items():
        day = "creation_day" if "creation_day" in df.columns else "day"
        lag = F.floor(
            (F.unix_micros("arrived_at") - F.unix_date(F.col(day)).cast("long") * _DAY_MICROS) / F.lit(_DAY_MICROS)
        )
        parts.append(df.select(F.lit(name).alias("log"), lag.cast("int").alias("lag_days")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("log", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_event_rows(logs: dict[str, DataFrame]) -> DataFrame:
    """Event ids held by two or more rows, and whether all copies are identical.

    Repeated ids are found first, so that only their rows are compared on every
    column (NULL equal to NULL).
    """
    parts = []
    for name, df in logs.items():
        repeated = df.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("event_id")
        rows = df.join(repeated, "event_id", "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            versions.groupBy("event_id").agg(
                F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_versions")
            ).select(F.lit(name).alias("log"), "event_id", "copies", (F.col("_versions") == 1).alias("identical"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("copies") >= 2)


def _first_failure(reasons: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in reasons:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def fraud_condition() -> Column:
    return F.col("filter_code").isNotNull() & (F.col("filter_code") != 0)


def staff_condition() -> Column:
    return F.col("state_code").isNotNull() & (F.col("state_code") != 1)


def rejected_events(logs: dict[str, DataFrame]) -> DataFrame:
    """Event rows failing a cleaning check, with the first reason; copies give one row."""
    reason = _first_failure(
        [
            ("fraud", fraud_condition()),
            ("staff", staff_condition()),
            ("blank_show_uid", is_blank("show_uid")),
            ("blank_test_buckets", is_blank("test_buckets")),
        ]
    )
    parts = [
        df.select(F.lit(name).alias("log"), "event_id", "day", reason.alias("reason")) for name, df in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull()).distinct()


def cleaning_funnel(raw_logs: dict[str, DataFrame], clean_logs: dict[str, DataFrame], spec: BuildSpec) -> DataFrame:
    """Rows each cleaning check removes, per log and day of the build range.

    Every row is counted under the first check it fails; rows passing all
    three checks are either the kept row of their offer and block or a
    duplicate, so raw = fraud + staff + blank + duplicate + kept.
    """
    fraud = fraud_condition()
    staff = ~fraud & staff_condition()
    blank = ~fraud & ~staff & (is_blank("show_uid") | is_blank("test_buckets"))
    passing = ~fraud & ~staff & ~blank
    parts = []
    for name, raw in raw_logs.items():
        in_days = cleaning.day_range_filter(raw, spec.start_day, spec.end_day)
        counts = in_days.groupBy("day").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(fraud).alias("fraud_rows"),
            F.count_if(staff).alias("staff_rows"),
            F.count_if(blank).alias("blank_id_rows"),
            F.count_if(passing).alias("_passing"),
        )
        kept = clean_logs[name].groupBy("day").agg(F.count(F.lit(1)).alias("kept_rows"))
        joined = counts.join(kept, "day", "left").withColumn("kept_rows", F.coalesce("kept_rows", F.lit(0)))
        parts.append(
            joined.select(
                F.lit(name).alias("log"),
                "day",
                "raw_rows",
                "fraud_rows",
                "staff_rows",
                "blank_id_rows",
                (F.col("_passing") - F.col("kept_rows")).alias("duplicate_rows"),
                F.col("kept_rows").cast("long").alias("kept_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_dropped_events(passing_logs: dict[str, DataFrame]) -> DataFrame:
    """Rows removed as repeats of an offer in a page block, with the event kept instead.

    The kept id per (offer, block) is a partial aggregate; dropped rows find it
    through a NULL-safe equi-join, which adaptive execution splits when one
    offer and block is hot.
    """
    keys = cleaning.DEDUP_KEYS
    parts = []
    for name, df in passing_logs.items():
        rows = df.select("event_id", "day", *keys).distinct()
        kept = rows.groupBy(*keys).agg(F.min("event_id").alias("kept_event_id"))
        cond = [rows[k].eqNullSafe(kept[k]) for k in keys]
        joined = rows.join(kept, cond).where(F.col("event_id") != F.col("kept_event_id"))
        parts.append(joined.select(F.lit(name).alias("log"), "event_id", "day", "kept_event_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def membership_rows(cart_events: DataFrame, click_events: DataFrame) -> DataFrame:
    """Tokens of clean events of both logs, with channel, event id and day."""
    events = cart_events.select(F.lit("cpa").alias("click_type"), "event_id", "day", "test_buckets").unionByName(
        click_events.select(F.lit("cpc").alias("click_type"), "event_id", "day", "test_buckets")
    )
    return facts.membership_tokens(events)


def invalid_membership_tokens(cart_events: DataFrame, click_events: DataFrame) -> DataFrame:
    """Tokens that cannot be analysed: non-numeric bucket, missing or malformed slot."""
    problem = _first_failure(
        [
            ("bad_bucket", ~is_digits("test_bucket_id")),
            ("missing_slot", F.col("test_bucket_split_id").isNull()),
            ("bad_slot", ~is_digits("test_bucket_split_id")),
        ]
    )
    tokens = membership_rows(cart_events, click_events)
    return tokens.select("click_type", "event_id", "token_pos", "token", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def numeric_memberships(cart_events: DataFrame, click_events: DataFrame) -> DataFrame:
    """Tokens whose bucket is digits only, with its integer value as ``bucket_id``."""
    tokens = membership_rows(cart_events, click_events)
    return tokens.withColumn("bucket_id", digits_to_int("test_bucket_id")).where(F.col("bucket_id").isNotNull())


def unregistered_buckets(cart_events: DataFrame, click_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Numeric buckets carried by clean events that the registry does not know."""
    known = checked_broadcast(registry.select("bucket_id"), REGISTRY_BROADCAST_MAX_ROWS)
    tokens = numeric_memberships(cart_events, click_events).join(known, "bucket_id", "left_anti")
    return tokens.groupBy("bucket_id").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("click_type", "event_id").alias("events"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def unmatched_conversion_keys(click_events: DataFrame, rates: DataFrame) -> DataFrame:
    """Lookup keys of clean clicks that find no conversion rate (NULL keys never match)."""
    keys = ["hid", "cpa", "is_home_region"]
    lookup = checked_broadcast(rates.select(*keys).distinct(), 2_000_000)
    unmatched = click_events.join(lookup, keys, "left_anti")
    return unmatched.groupBy("hid", "is_home_region", "cpa").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("price").alias("price_total")
    )


def duplicate_conversion_keys(rates: DataFrame) -> DataFrame:
    """Lookup keys present more than once, which multiply the clicks they match."""
    grouped = rates.groupBy("hid", "is_home_region", "cpa").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("aconv_b").alias("min_rate"),
        F.max("aconv_b").alias("max_rate"),
        F.count_if(F.col("aconv_b").isNull()).alias("null_rates"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def orphan_order_lines(order_lines: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Valid order lines whose impression matches no clean cart event."""
    orphans = order_lines.join(cart_events.select("show_uid"), "show_uid", "left_anti")
    return orphans.dropDuplicates(["order_id", "line_no"]).select(
        "order_id", "line_no", "show_uid", "creation_day", "order_is_billed", "revenue_is_billed_rub"
    )


def orders_outside_window(order_log: DataFrame, cart_events: DataFrame, spec: BuildSpec) -> DataFrame:
    """Lines of clean cart impressions that the build's order window leaves out."""
    lines = cleaning.nonblank_filter(cleaning.fake_order_filter(order_log), "show_uid").where(
        (F.col("creation_day") < F.lit(spec.start_day)) | (F.col("creation_day") > F.lit(spec.order_end_day))
    )
    first_day = cart_events.groupBy("show_uid").agg(F.min("day").alias("first_event_day"))
    joined = lines.select("order_id", "line_no", "show_uid", "creation_day").join(first_day, "show_uid")
    return joined.dropDuplicates(["order_id", "line_no"]).select(
        "order_id",
        "line_no",
        "show_uid",
        "creation_day",
        "first_event_day",
        F.datediff("creation_day", "first_event_day").cast("int").alias("lag_days"),
    )


def order_fanout(cart_events: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Clean cart events by the number of valid order lines they match (0 included)."""
    per_uid = order_lines.groupBy("show_uid").agg(F.count(F.lit(1)).alias("_k"))
    k = F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    joined = cart_events.select("show_uid").join(per_uid, "show_uid", "left")
    return joined.groupBy(k.alias("matched_lines")).agg(F.count(F.lit(1)).alias("cart_events"))


COUNT_METRICS = ("cpc_clicks_num", "cpa_clicks_num", "cpa_orders_num", "cpa_order_is_billed_num", "all_clicks_num")


def cube_invariant_violations(cube: DataFrame) -> DataFrame:
    """One row per cube row and law it breaks; a cube built from correct facts gives none."""
    laws = [
        ("clicks_sum", F.col("all_clicks_num") != F.col("cpc_clicks_num") + F.col("cpa_clicks_num")),
        ("billed_over_orders", F.col("cpa_order_is_billed_num") > F.col("cpa_orders_num")),
        ("nested_flags", (F.col("pp_do") & ~F.col("pp_km")) | (F.col("pp_km") & ~F.col("pp_market"))),
        ("not_market", ~F.col("pp_market")),
        ("negative_count", F.greatest(*[F.col(c) < 0 for c in COUNT_METRICS])),
        ("empty_cell", F.col("all_clicks_num") == 0),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in laws])
    out = cube.select(
        "test_bucket_id", "split_id", "pp_do", "pp_km", "pp_market", F.explode(broken).alias("law")
    )
    return out.where(F.col("law").isNotNull())


class CubeInvariantError(ValueError):
    """Raised when a cube breaks one of the laws of its metrics."""


def assert_cube_invariants(cube: DataFrame) -> DataFrame:
    """Fails the run when the cube breaks a law; returns the (empty) findings otherwise."""
    violations = cube_invariant_violations(cube)
    sample = violations.limit(20).collect()
    if sample:
        raise CubeInvariantError(f"experiment cube breaks its laws, for example: {sample}")
    return violations


def validate_requests(requests: DataFrame, registry: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Problems of each analysis request, one row per request and problem."""
    reg = checked_broadcast(registry.select("bucket_id", "experiment_id"), REGISTRY_BROADCAST_MAX_ROWS)
    ids = requests.select(
        "request_id", F.explode(F.array_distinct(F.concat("test_ids", "control_ids"))).alias("bucket_id")
    )
    unknown = ids.join(reg, "bucket_id", "left_anti").select(
        "request_id", F.lit("unknown_bucket").alias("problem"), "bucket_id"
    )
    present = (
        metrics.tag_requests(facts_df, requests)
        .select("request_id", F.col("test_bucket_id").alias("bucket_id"))
        .distinct()
    )
    without_rows = ids.join(present, ["request_id", "bucket_id"], "left_anti").select(
        "request_id", F.lit("bucket_without_rows").alias("problem"), "bucket_id"
    )
    overlap = requests.select(
        "request_id", F.explode(F.array_intersect("test_ids", "control_ids")).alias("bucket_id")
    ).select("request_id", F.lit("arm_overlap").alias("problem"), "bucket_id")
    mixed = (
        ids.join(reg, "bucket_id")
        .groupBy("request_id")
        .agg(F.count_distinct("experiment_id").alias("_n"))
        .where(F.col("_n") > 1)
        .select("request_id", F.lit("mixed_experiments").alias("problem"), F.lit(None).cast("int").alias("bucket_id"))
    )
    bad_days = requests.where(F.col("start_day") > F.col("end_day")).select(
        "request_id", F.lit("bad_days").alias("problem"), F.lit(None).cast("int").alias("bucket_id")
    )
    bad_splits = requests.where(F.col("num_splits") < 1).select(
        "request_id", F.lit("bad_splits").alias("problem"), F.lit(None).cast("int").alias("bucket_id")
    )
    out = unknown
    for part in (without_rows, overlap, mixed, bad_days, bad_splits):
        out = out.unionByName(part)
    return out


def bucket_activity(facts_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Where and when each bucket appears in the facts, beside the registry's plan.

    Facts are first reduced to (bucket, day) counts, a partial aggregate, so
    the comparison with the registry runs on a small table.
    """
    daily = (
        facts_df.withColumn("bucket_id", digits_to_int("test_bucket_id"))
        .where(F.col("bucket_id").isNotNull())
        .groupBy("bucket_id", "day")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("click_type") == "cpa").alias("_cpa"),
            F.count_if(F.col("click_type") == "cpc").alias("_cpc"),
        )
    )
    reg = registry.select(
        "bucket_id", F.lower(F.trim("role")).alias("role"), "started", "ended", F.lit(True).alias("_known")
    )
    joined = daily.join(reg, "bucket_id", "full_outer")
    outside = F.col("day").isNotNull() & (
        (F.col("day") < F.col("started")) | (F.col("ended").isNotNull() & (F.col("day") > F.col("ended")))
    )
    in_registry = F.coalesce(F.max("_known"), F.lit(False))
    return joined.groupBy("bucket_id").agg(
        in_registry.alias("in_registry"),
        F.max("role").alias("role"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum("_cpa"), F.lit(0)).cast("long").alias("cpa_rows"),
        F.coalesce(F.sum("_cpc"), F.lit(0)).cast("long").alias("cpc_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.when(in_registry, F.count_distinct(F.when(outside, F.col("day")))).alias("days_outside_plan"),
    )


def split_coverage(samples: DataFrame, num_splits: int) -> DataFrame:
    """How many splits each bucket fills at each level, and which are missing."""
    all_splits = F.sequence(F.lit(0).cast("long"), F.lit(num_splits - 1).cast("long"))
    return samples.groupBy("pplevel", "test_bucket_id").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.max(F.col("split_id").isNull()).alias("has_null_split"),
        F.sort_array(F.array_except(all_splits, F.collect_set("split_id"))).alias("missing_splits"),
        F.min("all_clicks_num").alias("min_clicks"),
        F.max("all_clicks_num").alias("max_clicks"),
    )
