"""Pack search keys and ISBNs into as few service requests as the limits allow.

Greedy packing looks sequential, since where a pack starts depends on every preceding key. However,
the only state is one number, the *cursor*: the current pack number times the capacity, plus that
pack's fill level. A block of keys can be summarized by a *transition table* (the ``effect``
column), which maps each starting fill level to the resulting cursor. Transitions compose, so a tree
of them yields every block's start cursor (a parallel prefix scan; Ladner and Fischer, JACM 1980).
The result is identical to a sequential pass over all keys, and no task holds more than a block.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from mentionrank.defaults import (
    COUNTS_URL,
    ISBNS_PER_LOOKUP,
    MAX_QUERY_LENGTH,
    REQUESTS_PER_BATCH,
)
from mentionrank.functions.arrays import let, scan
from mentionrank.functions.keys import KEY_SEPARATOR, request_url
from mentionrank.functions.numbers import integer_divide
from mentionrank.operators.ordering import Order, number_rows
from mentionrank.session import materialize

BLOCK_SIZE = 256


def filter_query_length(
    keys: DataFrame, max_length: int = MAX_QUERY_LENGTH
) -> DataFrame:
    """Keep keys whose encoded length is below the service's limit."""
    return keys.filter(length("query") < max_length)


def pack_queries(
    keys: DataFrame,
    order_by: Order,
    max_length: int = MAX_QUERY_LENGTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each key under the length limit a ``key_no`` (by ``order_by``) and a ``pack_no``.

    A key is added to the current pack if the pack stays shorter than ``max_length``; otherwise it
    starts a new pack.
    """
    # Every key's width includes a separator. The first key needs none, so add one to the capacity.
    capacity = max_length + len(KEY_SEPARATOR)
    width = (length("query") + len(KEY_SEPARATOR)).alias("width")

    def advance_cursor(cursor: Column, key_width: Column) -> Column:
        fill = cursor % capacity
        padding = when(fill + key_width < capacity, 0).otherwise(capacity - fill)
        return cursor + padding + key_width

    numbered_keys = number_rows(
        filter_query_length(keys, max_length), order_by, "key_no"
    )
    blocks = numbered_keys.groupBy(
        integer_divide(col("key_no"), block_size).alias("block")
    ).agg(sort_array(collect_list(struct("key_no", "query", width))).alias("keys"))
    blocks = materialize(blocks)
    widths = col("keys.width")
    transitions = blocks.select(
        "block", _block_transitions(widths, advance_cursor, capacity).alias("effect")
    )
    start_cursors = _compute_start_cursors(
        transitions, blocks.count(), capacity, block_size
    )

    key_end_cursors = F.slice(
        scan(widths, col("cursor"), advance_cursor), 2, block_size
    )
    packed_keys = zip_with(
        "keys",
        key_end_cursors,
        lambda key, cursor: key.withField("pack_no", integer_divide(cursor, capacity)),
    )
    return blocks.join(start_cursors, "block").select(inline(packed_keys)).drop("width")


def _block_transitions(
    widths: Column, advance_cursor: Callable[[Column, Column], Column], capacity: int
) -> Column:
    """Build a block's transition table, mapping each starting fill level to the end cursor.

    The fill level only determines the prefix of keys that fits in the current pack. The remaining
    keys start a new pack, so the block is scanned once per prefix rather than once per fill level.
    """
    leading_widths = F.slice(widths, 1, capacity // len(KEY_SEPARATOR))
    prefix_widths = F.filter(
        scan(leading_widths, lit(0), lambda acc, x: acc + x),
        lambda width: width < capacity,
    )
    new_pack_cursor = lit(capacity).cast("long")
    splits = transform(
        prefix_widths,
        lambda prefix_width, num_keys: struct(
            prefix_width.alias("lead"),
            when(
                num_keys < size(widths),
                aggregate(
                    F.slice(widths, num_keys + 1, size(widths)),
                    new_pack_cursor,
                    advance_cursor,
                ),
            ).alias("after_rest"),
        ),
    )

    def get_end_cursor(fill: Column, candidates: Column) -> Column:
        longest_prefix = element_at(
            F.filter(candidates, lambda split: fill + split.lead < capacity), -1
        )
        return coalesce(longest_prefix.after_rest, fill + longest_prefix.lead)

    fill_levels = _fill_levels(capacity)
    return let(
        splits,
        lambda candidates: transform(
            fill_levels, lambda fill: get_end_cursor(fill, candidates)
        ),
    )


def _compute_start_cursors(
    transitions: DataFrame, num_blocks: int, capacity: int, fan_in: int
) -> DataFrame:
    """Compute each block's start cursor with a recursive prefix scan over the transition tables."""

    def apply_transition(cursor: Column, transition: Column) -> Column:
        fill = cursor % capacity
        return cursor - fill + transition[fill.cast("int")]

    groups = transitions.groupBy(
        integer_divide(col("block"), fan_in).alias("block")
    ).agg(
        sort_array(collect_list(struct("block", "effect")))["effect"].alias("effects")
    )
    if num_blocks <= fan_in:
        groups = groups.withColumn("cursor", lit(0).cast("long"))
    else:
        composed = transform(
            _fill_levels(capacity),
            lambda fill: aggregate("effects", fill, apply_transition),
        )
        group_transitions = groups.select("block", composed.alias("effect"))
        groups = groups.join(
            _compute_start_cursors(
                group_transitions, ceil(num_blocks / fan_in), capacity, fan_in
            ),
            "block",
        )
    start_cursors = F.slice(
        scan(col("effects"), col("cursor"), apply_transition), 1, size("effects")
    )
    return groups.select(
        "block", posexplode(start_cursors).alias("member", "cursor")
    ).select((col("block") * fan_in + col("member")).alias("block"), "cursor")


def _fill_levels(capacity: int) -> Column:
    return sequence(lit(0).cast("long"), lit(capacity - 1))


def batch_columns(
    request_no: Column, batch_size: int = REQUESTS_PER_BATCH
) -> dict[str, Column]:
    """Return the ``batch_no`` and ``batch_pos`` columns for a 0-based request number."""
    return {
        "batch_no": integer_divide(request_no, batch_size),
        "batch_pos": (request_no % batch_size).cast("int"),
    }


def pack_requests(
    packed_keys: DataFrame,
    endpoint: str = COUNTS_URL,
    batch_size: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Build one count request per pack from ``pack_queries``, with its queue batch and position."""
    keys = sort_array(collect_list(struct("key_no", "query")))["query"]
    return (
        packed_keys.groupBy("pack_no")
        .agg(
            request_url(array_join(keys, KEY_SEPARATOR), endpoint).alias("request_url"),
            count("*").cast("int").alias("books"),
        )
        .withColumns(batch_columns(col("pack_no"), batch_size))
    )


def chunk_isbns(isbns: DataFrame, chunk_size: int = ISBNS_PER_LOOKUP) -> DataFrame:
    """Build bulk lookup payloads of ``chunk_size`` ISBNs each; only the last may have fewer."""
    isbn_csv = array_join(sort_array(collect_list("isbn")), ",")
    return (
        number_rows(isbns.select("isbn"), ["isbn"], "isbn_no")
        .groupBy(integer_divide(col("isbn_no"), chunk_size).alias("chunk_no"))
        .agg(
            count("*").cast("int").alias("isbn_count"),
            concat(lit("isbns="), isbn_csv).alias("payload"),
        )
    )
