"""Whether the effect of one experiment depends on the arm of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast
from armlift.functions.distributions import normal_p_value
from armlift.operators import attribution, metrics, stats
from armlift.operators.event_counts import first_memberships
from armlift.operators.quality import REGISTRY_BROADCAST_MAX_ROWS
from armlift.session import cut_lineage

NUM_SPLITS = 20


def arm_pairs(registry: DataFrame) -> DataFrame:
    """Every control bucket with every test bucket of the same experiment."""
    role = F.lower(F.trim("role"))
    sides = [
        registry.where(role == name).select("experiment_id", F.col("bucket_id").alias(name)) for name in ("control", "test")
    ]
    return sides[0].join(sides[1], "experiment_id")


def shared_price_cells(
    clicks: DataFrame, registry: DataFrame, spec: BuildSpec, num_splits: int = NUM_SPLITS
) -> DataFrame:
    """Price per click of the events that are in bucket ``p`` and in bucket ``q`` of a later experiment.

    An event's memberships are paired inside the event, first buckets before second
    ones, and only buckets of the registry take part, so a list of hundreds of
    unknown buckets gives few pairs. The pairs are summed before any shuffle.
    """
    known = checked_broadcast(registry.select("bucket_id", "experiment_id"), REGISTRY_BROADCAST_MAX_ROWS)
    rows = clicks.where(F.col("price").isNotNull()).select("price", first_memberships().alias("members"))
    first = rows.select("*", F.explode("members").alias("m")).select(
        "price", "members", F.col("m.bucket").alias("p"), F.col("m.slot_text").alias("test_bucket_split_id")
    )
    first = first.join(known.toDF("p", "_experiment"), "p").withColumn("split_id", metrics.split_id_column(num_splits))
    both = first.select("price", "p", "split_id", "_experiment", F.explode("members.bucket").alias("q"))
    both = both.join(known.toDF("q", "_other"), "q").where(F.col("_experiment") < F.col("_other"))
    per_split = both.groupBy("p", "q", "split_id").agg(
        F.sum(attribution.click_price_conversion("price", spec)).cast("double").alias("x"), F.count("*").alias("y")
    )
    return stats.ratio_of_sums(per_split, ["p", "q"])


def interaction_effects(clicks: DataFrame, registry: DataFrame, spec: BuildSpec) -> DataFrame:
    """How much an experiment's effect on click price changes with the arm of another one.

    One row for every control and test bucket of one experiment with a control and
    a test bucket of a later one. The effect is measured among the events that
    are also in the other experiment's control bucket, and again among those in its
    test bucket; the interaction is the difference. Its variance is the sum of those
    of the four cells. Effects are NULL where a cell has no events, the p-value also
    where a cell has a single split or prices do not vary.
    """
    cells = cut_lineage(shared_price_cells(clicks, registry, spec))
    pairs = arm_pairs(registry)
    a = pairs.toDF("_experiment", "control_a", "test_a")
    b = pairs.toDF("_other", "control_b", "test_b")
    # every pair of experiments is compared, so the result itself has a row for each of these
    found = a.join(b, F.col("_experiment") < F.col("_other"))
    for p in ("control", "test"):
        for q in ("control", "test"):
            cell = cells.toDF(f"{p}_a", f"{q}_b", *(f"{name}_{p}_{q}" for name in ("ratio", "variance", "events")))
            found = found.join(cell, [f"{p}_a", f"{q}_b"], "left")
    names = [f"{p}_{q}" for p in ("control", "test") for q in ("control", "test")]
    effect = {q: F.col(f"ratio_test_{q}") - F.col(f"ratio_control_{q}") for q in ("control", "test")}
    interaction = effect["test"] - effect["control"]
    variance = sum((F.col(f"variance_{name}") for name in names), F.lit(0.0))
    events = sum((F.coalesce(f"events_{name}", F.lit(0)) for name in names), F.lit(0))
    z = F.when(variance > 0, F.try_divide(interaction, F.sqrt(variance)))
    return found.select(
        *(F.col(name).cast("int").alias(name) for name in ("control_a", "test_a", "control_b", "test_b")),
        events.cast("long").alias("events"),
        effect["control"].alias("effect_in_control"),
        effect["test"].alias("effect_in_test"),
        interaction.alias("interaction"),
        normal_p_value(z).alias("p_value"),
    )
