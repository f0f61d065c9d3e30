"""Community detection and k-core decomposition."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, struct, when

from kithmark.operators.network.graph import Network
from kithmark.plans.components import label_components
from kithmark.plans.iteration import iterate
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import materialize, save

_BOUNDING_STEPS = 3
# Each peeling step reads its input twice, doubling the query plan until it is checkpointed.
_PEELS_PER_CHECKPOINT = 3
# Finding entire chains to remove costs about as much as this many checkpoints.
_CHECKPOINTS_PER_COLLAPSE = 6


def communities(network: Network, steps: int = 10) -> DataFrame:
    """Run label propagation and return each user's ``community_id`` and ``community_size``.

    In each step, all users synchronously adopt the most frequent label among their friends and
    themselves. Ties go to the smallest label.
    """

    def propagate_labels(labels: DataFrame) -> DataFrame:
        label_counts = (
            network.send(labels, "community_id", to_self=True)
            .groupBy("user_id", "community_id")
            .count()
        )
        top_label = F.min(struct(-col("count"), "community_id"))["community_id"]
        return label_counts.groupBy("user_id").agg(top_label.alias("community_id"))

    labels = iterate(
        network.users.select("user_id", col("user_id").alias("community_id")),
        propagate_labels,
        steps,
    )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return skew_aware_join(labels, save(sizes), ["community_id"]).select(
        "user_id", "community_id", "community_size"
    )


def core_numbers(network: Network) -> DataFrame:
    """Compute each user's ``core_number``, the largest ``k`` for which they belong to the k-core.

    An upper bound starts at the user's degree and is tightened by a few h-index iterations, each
    taking the largest ``h`` such that ``h`` friends have a bound of at least ``h``
    (Lü, Zhou, Zhang and Stanley, 2016). All levels up to those bounds are then peeled in parallel.
    Only users removed from a level send messages, so the long tail of small changes does not
    reprocess every edge. When peeling converges slowly, as on a long path, entire chains of users
    are removed at once.
    """
    initial_bounds = network.users.filter("friend_count > 0").select(
        "user_id", col("friend_count").alias("level")
    )
    bounds = iterate(initial_bounds, partial(_h_index, network), _BOUNDING_STEPS)
    core_members = _peel(network, _memberships(network, bounds))
    cores = core_members.groupBy("user_id").agg(
        F.max("level").cast("int").alias("core_number")
    )
    return network.users.join(cores, "user_id", "left").fillna(0, ["core_number"])


def _friends_by_level(network: Network, bounds: DataFrame) -> DataFrame:
    return network.send(bounds, "level").groupBy("user_id", "level").count()


def _cumulative_friend_count() -> Column:
    # The number of distinct levels is at most sqrt(2 * sum of degrees), which bounds the size of
    # each window partition.
    return F.sum("count").over(Window.partitionBy("user_id").orderBy(desc("level")))


def _h_index(network: Network, bounds: DataFrame) -> DataFrame:
    capped = _friends_by_level(network, bounds).withColumn(
        "level", least("level", _cumulative_friend_count())
    )
    return capped.groupBy("user_id").agg(F.max("level").alias("level"))


def _memberships(network: Network, bounds: DataFrame) -> DataFrame:
    """Return a row per ``level`` up to each user's bound, where ``spare`` is their degree there minus the level."""
    levels = bounds.selectExpr(
        "user_id",
        "explode(sequence(1L, level)) AS level",
        "0L AS count",
        "true AS is_member",
    )
    return (
        levels.unionByName(_friends_by_level(network, bounds), allowMissingColumns=True)
        .withColumn("spare", _cumulative_friend_count() - col("level"))
        .filter("is_member")
        .select("user_id", "level", "spare")
    )


def _peel(network: Network, members: DataFrame) -> DataFrame:
    """Iteratively remove members with too few friends in a level, and return the remaining members."""
    should_remove = col("spare") < 0
    removal_level = when(should_remove, col("level"))
    save_members = partial(
        save,
        counting=should_remove,
        lowest=F.min(removal_level),
        highest=F.max(removal_level),
    )
    converged = []
    active_levels = None
    checkpoint = save_members(members)
    for num_checkpoints in count(1):
        if not checkpoint.count:
            break
        is_active = col("level").between(
            checkpoint.measures["lowest"], checkpoint.measures["highest"]
        )
        members = checkpoint.rows.filter(is_active)
        if num_checkpoints % _CHECKPOINTS_PER_COLLAPSE == 0:
            members = materialize(_mark_chains_for_removal(network, members))
        for _ in range(_PEELS_PER_CHECKPOINT):
            members = _remove_peeled_members(network, members)
        previous = checkpoint
        checkpoint = save_members(members)
        if previous.measures == active_levels:
            previous.discard()
        else:
            converged.append(previous.rows.filter(~is_active))
        active_levels = previous.measures
    return reduce(DataFrame.union, converged, checkpoint.rows)


def _mark_chains_for_removal(network: Network, members: DataFrame) -> DataFrame:
    """Propagate removal marks through connected components of critical members (``spare <= 0``)."""
    member_key = ["user_id", "level"]
    critical = save(members.filter("spare <= 0"))
    messages = network.send(critical.rows, "level", struct(*member_key).alias("sender"))
    edges = skew_aware_join(messages, critical, member_key, "left_semi").filter(
        "sender.user_id < user_id"
    )
    chains = materialize(
        label_components(edges.select("sender", struct(*member_key))).select(
            "node.*", "component_id"
        )
    )
    marked_chains = save(
        chains.join(critical.rows.filter("spare < 0"), member_key)
        .select("component_id")
        .distinct()
    )
    to_remove = skew_aware_join(chains, marked_chains, ["component_id"]).select(
        *member_key, lit(-1).alias("doom")
    )
    return members.join(to_remove, member_key, "left").select(
        *member_key, coalesce("doom", "spare").alias("spare")
    )


def _remove_peeled_members(network: Network, members: DataFrame) -> DataFrame:
    decrements = network.send(members.filter("spare < 0"), "level", lit(-1), lit(False))
    return (
        members.filter("spare >= 0")
        .selectExpr("*", "true AS is_member")
        .union(decrements)
        .groupBy("user_id", "level")
        .agg(F.sum("spare").alias("spare"), F.max("is_member").alias("is_member"))
        .filter("is_member")
        .drop("is_member")
    )
