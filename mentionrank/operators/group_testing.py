"""Group testing: count packs of keys first, then count individual keys only in high-count packs.

Most books are not mentioned in a given week, so one request for a whole pack rules many out at
once. ``packs`` has one row per ``message_id`` with its ``request_url``, and ``sets`` is the
output of ``mention_sets`` for the packs' keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from mentionrank.defaults import BOARD_SIZE, MAX_RETAINED_PACKS
from mentionrank.functions.arrays import scan
from mentionrank.functions.keys import KEY_SEPARATOR, pack_keys
from mentionrank.operators.joins import skew_aware_join, union_batches
from mentionrank.operators.mentions import (
    index_keys,
    count_posts_per_key,
    mention_sets,
    explode_mention_sets,
)
from mentionrank.operators.ordering import top_per_key
from mentionrank.session import materialize

# Keys that appear in more groups than this are treated as hot keys and counted separately.
HOT_KEY_GROUP_THRESHOLD = 64


def get_distinct_pack_keys(packs: DataFrame, *per: str) -> DataFrame:
    """Return the distinct keys in the packs for each value of the ``per`` columns."""
    return packs.select(
        *per, explode(pack_keys("request_url")).alias("query")
    ).distinct()


def build_pack_mention_sets(posts: DataFrame, packs: DataFrame) -> DataFrame:
    """Build the ``mention_sets`` for all keys in the packs."""
    return mention_sets(posts, index_keys(get_distinct_pack_keys(packs)))


def _join_groups_to_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of group and mention set that share a key.

    The columns of ``members`` other than ``query`` identify the group.
    """
    return (
        skew_aware_join(members, explode_mention_sets(sets), ["query"])
        .drop("query")
        .distinct()
    )


def _count_posts_per_group(
    members: DataFrame, sets: DataFrame, output_col: str, hot_key_threshold: int
) -> DataFrame:
    """Count the posts that mention any ``query`` in each group.

    A direct join would repeat a hot key's mention sets once per group containing the key. Instead,
    a group's hot keys form its *core*. Each distinct core is counted once, and each group then adds
    the mention sets that its core does not match.
    """
    group_cols = [column for column in members.columns if column != "query"]
    hot_keys = (
        members.groupBy("query")
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("query")
    )
    if hot_keys.isEmpty():
        partial_counts = [_join_groups_to_sets(members, sets)]
    else:
        members, sets = materialize(members), materialize(sets)
        cores = materialize(
            skew_aware_join(members, hot_keys, ["query"], "left_semi")
            .groupBy(*group_cols)
            .agg(
                concat_ws(KEY_SEPARATOR, sort_array(collect_set("query"))).alias("core")
            )
        )
        core_keys = explode(split("core", KEY_SEPARATOR))
        core_matches = _join_groups_to_sets(
            cores.select("core").distinct().withColumn("query", core_keys), sets
        )
        non_core_members = skew_aware_join(
            members, hot_keys, ["query"], "left_anti"
        ).join(cores, group_cols, "left")
        partial_counts = [
            skew_aware_join(
                cores,
                core_matches.groupBy("core").agg(F.sum("posts").alias("posts")),
                ["core"],
            ),
            skew_aware_join(
                _join_groups_to_sets(non_core_members, sets),
                core_matches,
                ["core", "set_id"],
                "left_anti",
            ),
        ]
    zero_counts = members.withColumn("posts", lit(0))
    return (
        union_batches(zero_counts, *partial_counts)
        .groupBy(*group_cols)
        .agg(F.sum("posts").alias(output_col))
    )


def count_posts_per_pack(
    packs: DataFrame, sets: DataFrame, hot_key_threshold: int = HOT_KEY_GROUP_THRESHOLD
) -> DataFrame:
    """Compute ``pack_count``, the number of posts that mention at least one key in each pack."""
    members = packs.select(
        "message_id", explode_outer(pack_keys("request_url")).alias("query")
    )
    return _count_posts_per_group(members, sets, "pack_count", hot_key_threshold)


def best_packs(
    counts: DataFrame,
    max_packs: int = MAX_RETAINED_PACKS,
    tie: str = "message_id",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``max_packs`` packs by positive ``pack_count``, with their ``rank``."""
    return top_per_key(
        counts.filter("pack_count > 0"), per, [desc("pack_count"), tie], max_packs
    )


def compute_recall_by_cutoff(
    packs: DataFrame, sets: DataFrame, cutoffs: Sequence[int], top_n: int = BOARD_SIZE
) -> DataFrame:
    """Compute the request count and recall of the true ``top_n`` keys at each pack rank cutoff."""
    sets = materialize(sets)
    retained_packs = materialize(
        best_packs(count_posts_per_pack(packs, sets), max(cutoffs))
    )
    retained_keys = (
        packs.join(retained_packs, "message_id")
        .select("rank", explode(pack_keys("request_url")).alias("query"))
        .groupBy("query")
        .agg(F.min("rank").alias("rank"))
    )
    ground_truth = (
        count_posts_per_key(sets).orderBy(desc("mentions"), "query").limit(top_n)
    )

    # Emit one row per counted item, with its metric and the smallest cutoff that includes it.
    def to_metric_rows(df: DataFrame, metric: str, rank: Column) -> DataFrame:
        return df.select(lit(metric).alias("figure"), rank.alias("rank"))

    zero_rank, rank = lit(0), col("rank")
    metric_rows = (
        to_metric_rows(retained_packs, "kept_packs", rank)
        .union(to_metric_rows(packs, "requests", zero_rank))
        .union(to_metric_rows(retained_keys, "requests", rank))
        .union(to_metric_rows(ground_truth, "true_books", zero_rank))
        .union(
            to_metric_rows(
                retained_keys.join(ground_truth, "query"), "found_books", rank
            )
        )
    )
    metrics = ("kept_packs", "requests", "true_books", "found_books")
    cutoff_structs = [
        struct(
            lit(cutoff).alias("cut_off"),
            *[
                count_if((col("figure") == m) & (rank <= cutoff)).alias(m)
                for m in metrics
            ],
        )
        for cutoff in cutoffs
    ]
    totals = metric_rows.agg(array(*cutoff_structs).alias("rows")).select(
        inline("rows")
    )
    return totals.withColumn("recall", try_divide("found_books", "true_books"))


def bisect_high_count_packs(
    packs: DataFrame, sets: DataFrame, split_threshold: int = 10
) -> DataFrame:
    """Return every key group visited by recursively bisecting the packs, with its post count.

    A group is split if it has at least ``split_threshold`` posts. A child never has more posts than
    its parent, so a group is visited if and only if its parent meets the threshold. All possible
    groups can therefore be counted at once, without iterating over depths.
    """
    position, size = col("position"), col("size")

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("first_pos"), last.alias("last_pos"))

    def get_child_span(parent: Column, _: Column) -> Column:
        midpoint = shiftright(parent.first_pos + parent.last_pos, 1)
        lower = make_span(parent.first_pos, midpoint)
        upper = make_span(midpoint + 1, parent.last_pos)
        return when(position <= midpoint, lower).otherwise(upper)

    depths = sequence(lit(1), length(F.bin(size)))
    spans = array_distinct(scan(depths, make_span(lit(0), size - 1), get_child_span))
    members = (
        packs.select("message_id", pack_keys("request_url").alias("keys"))
        .select("message_id", F.size("keys").alias("size"), "keys")
        .select("message_id", "size", posexplode("keys").alias("position", "query"))
        .select("message_id", "query", spans.alias("spans"))
        .select("*", posexplode_outer("spans").alias("depth", "span"))
        .withColumn("parent", get("spans", col("depth") - 1).first_pos)
        .select("message_id", "span.*", "depth", "parent", "query")
    )
    groups = materialize(
        _count_posts_per_group(
            materialize(members), sets, "post_count", HOT_KEY_GROUP_THRESHOLD
        )
    )
    split_parents = groups.filter(col("post_count") >= split_threshold).select(
        "message_id",
        (col("depth") + 1).alias("depth"),
        col("first_pos").alias("parent"),
    )
    child_groups = groups.join(
        split_parents, ["message_id", "depth", "parent"], "left_semi"
    )
    return groups.filter("depth = 0").unionByName(child_groups).drop("parent")
