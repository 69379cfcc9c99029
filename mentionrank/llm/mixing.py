"""Mix overlapping sources to match target weights while minimizing repeated text.

A document may belong to several sources, such as "news" and "French", and can count towards the
quota of any of them. Spark aggregates word counts by membership *pattern*, the set of sources that
a document belongs to. A minimum-cost flow over this small aggregate determines how many words each
pattern supplies to each source. Spark then sorts each pattern's documents in a seeded random order
and assigns them to sources accordingly.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    desc,
    flatten,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from mentionrank.llm.frames import (
    WORD_PATTERN,
    select_with_id,
    text_or_empty,
    join_lookup,
)
from mentionrank.operators.ordering import first_per_key, running_aggregate
from mentionrank.session import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Number of times the marginal cost per word increases during each pass over a pattern.
COST_STEPS = 16


@dataclass(frozen=True)
class MixPlan:
    """Per-source targets and per-document assignments for a corpus mix.

    ``sources`` has columns ``source``, ``source_size``, ``target`` and ``routed`` (the word count
    allocated by the flow solver). ``documents`` has columns ``id``, ``pattern``, ``size`` and
    ``uses`` (the sources that the document is assigned to, with one entry per copy).
    """

    sources: DataFrame
    documents: DataFrame

    def apply(self, documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return the mixed corpus, emitting each input row once per assignment.

        Adds ``copy`` (zero-based) and ``mix_source``, replacing existing columns with those names.
        Rows that share an id each receive all of that id's assignments.
        """
        assignments_df = self.documents.select("id", posexplode("uses"))
        return join_lookup(
            documents,
            assignments_df,
            {"id": col(id_column)},
            lambda assignment: {
                "copy": assignment["pos"],
                "mix_source": assignment["col"],
            },
            "inner",
        )


def plan_mix(
    documents: DataFrame,
    memberships: Column,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using each document at most
    ``max_repeats`` times.

    ``memberships`` is an array column of each row's sources; a null element is a regular source.
    ``weights`` maps sources to weights, or is a callable that builds this mapping from the sorted
    sources. Sources without a weight receive no allocation. Documents are never split, so each
    pattern-to-source allocation is off by less than the size of the pattern's longest document.
    If the combined targets of overlapping sources exceed what their documents can supply,
    ``routed`` stays below ``target``.

    Documents with no words, no sources or a null id are never selected. Rows are deduplicated by
    id, keeping the longest. Other columns are ignored. The flow is solved on the driver, so more
    than ``max_patterns`` patterns raise ``ValueError`` to avoid exhausting its resources.
    """
    source_names = coalesce(memberships.cast("array<string>"), array())
    sizes_df = select_with_id(
        documents,
        id_column,
        pattern=array_sort(array_distinct(source_names)),
        size=regexp_count(text_or_empty(text_column), lit(WORD_PATTERN)).cast("long"),
    )
    deduped_df = materialize(first_per_key(sizes_df, ["id"], [desc("size"), "pattern"]))
    totals = (
        deduped_df.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"documents belong to more than {max_patterns} different sets of sources"
        )
    supplies = {tuple(pattern): size for pattern, size in totals}

    sizes = _source_sizes(supplies)
    weights = weights(list(sizes)) if callable(weights) else weights
    limits = {source: max_repeats * size for source, size in sizes.items()}
    targets = allocate_budget(
        Fraction(budget) * sum(supplies.values()), weights, limits
    )
    flows = solve_min_cost_flow(
        supplies, {s: round(target) for s, target in targets.items()}, max_repeats
    )

    spark = documents.sparkSession
    sources_df = spark.createDataFrame(
        [
            (s, size, float(targets[s]), sum(flows[s].values()))
            for s, size in sizes.items()
        ],
        "source string, source_size long, target double, routed long",
    )
    ranges_df = spark.createDataFrame(
        [
            (list(pattern), size, _allocate_word_ranges(pattern, flows))
            for pattern, size in supplies.items()
        ],
        "pattern array<string>, lap long, arcs array<struct<source string, start long, end long>>",
    )
    return MixPlan(
        sources_df, _assign_documents(deduped_df, ranges_df, max_repeats, seed)
    )


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit."""
    positive_weights = {
        s: Fraction(weights[s]) for s in limits if weights.get(s, 0) > 0
    }
    targets = dict.fromkeys(limits, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda s: limits[s] / positive_weights[s]
    ):
        targets[source] = min(
            Fraction(limits[source]),
            budget * positive_weights[source] / remaining_weight,
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[Pattern, int]]:
    """Solve a min-cost max-flow and return the word count each source receives from each pattern.

    A pattern's supply enters through parallel arcs of increasing cost, each with a capacity of
    ``1 / COST_STEPS`` of the pattern's size, which makes the cost of repetition convex. All other
    arcs have zero cost, so the shortest augmenting path always starts with the cheapest arc that
    has residual capacity. Successive shortest paths therefore saturate the arcs in cost order,
    rerouting earlier flow as needed.
    """
    flows = {source: defaultdict(int) for source in quotas}
    demand, saturated = dict(quotas), set()
    patterns = sorted(
        supplies, key=lambda pattern: [_source_sort_key(s) for s in pattern]
    )
    for step in range(max_repeats * COST_STEPS):
        for pattern in patterns:
            size = supplies[pattern]
            capacity = size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            while capacity and (
                path := _find_augmenting_path(pattern, flows, demand, saturated)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                amount = min(
                    capacity,
                    demand[path[-1][1]],
                    *(flows[s][p] for p, s in reverse_arcs),
                )
                for supplier, source in path:
                    flows[source][supplier] += amount
                for supplier, source in reverse_arcs:
                    flows[source][supplier] -= amount
                demand[path[-1][1]] -= amount
                capacity -= amount
    return {source: dict(inflows) for source, inflows in flows.items()}


def _find_augmenting_path(
    start: Pattern, flows: dict, demand: dict, saturated: set
) -> list[tuple[Pattern, Source]]:
    """Find a path from ``start`` to a source with unmet demand using breadth-first search.

    Each arc after the first reroutes a pattern's flow away from the previous source. If no path
    exists, permanently add the visited sources to ``saturated`` and return an empty list.
    """
    paths = {source: [(start, source)] for source in start if source not in saturated}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if demand[source]:
            return paths[source]
        for supplier in (supplier for supplier, flow in flows[source].items() if flow):
            for next_source in supplier:
                if next_source not in paths and next_source not in saturated:
                    paths[next_source] = [*paths[source], (supplier, next_source)]
                    queue.append(next_source)
    saturated.update(paths)
    return []


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _source_sizes(supplies: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return the word count per source, with sources in code point order and null last."""
    sizes = defaultdict(int)
    for pattern, size in supplies.items():
        for source in pattern:
            sizes[source] += size
    return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}


def _allocate_word_ranges(
    pattern: Pattern, flows: dict
) -> list[tuple[Source, int, int]]:
    """Convert the pattern's flow to each source into consecutive ranges of word offsets."""
    ranges, start = [], 0
    for source in pattern:
        if word_count := flows[source].get(pattern, 0):
            ranges.append((source, start, start + word_count))
            start += word_count
    return ranges


def _assign_documents(
    sizes_df: DataFrame, ranges_df: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Assign documents to sources by word range, cycling through each pattern's documents.

    A document is assigned once for each pass in which a range contains its midpoint, so no document
    is repeated until all documents in its pattern have been used.
    """
    keyed_df = sizes_df.withColumns(
        {"lot": xxhash64(lit(seed), "id"), "end": col("size")}
    )
    offsets_df = running_aggregate(keyed_df, ["pattern"], ["lot", "id"], "end", F.sum)
    midpoint = col("end") - shiftright(col("size") + 1, 1)

    def get_sources_for_pass(pass_index: Column) -> Column:
        offset = midpoint + pass_index * col("lap")
        matching_ranges = F.filter(
            "arcs", lambda r: (r["start"] <= offset) & (offset < r["end"])
        )
        return matching_ranges["source"]

    uses = flatten(
        transform(sequence(lit(0), lit(max_repeats - 1)), get_sources_for_pass)
    )
    return offsets_df.join(broadcast(ranges_df), "pattern").select(
        "id",
        "pattern",
        "size",
        when(col("size") > 0, uses).otherwise(array()).alias("uses"),
    )
