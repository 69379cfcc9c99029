"""A Bloom filter built from DataFrame operations, for pruning rows at scan time before a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from mentionrank.session import materialize

# The filter is a broadcast table of at most 2^22 blocks. At four members per block, the false
# positive rate is about 1 in 150. It rises gradually beyond 16 million members.
_MAX_BLOCKS = 1 << 22
_MEMBERS_PER_BLOCK = 4
# Map each 64-bit field of a block to the hash shifts that select its bit positions.
_MEMBER_BITS = {"_bloom_members": (0, 6, 12, 18)}
_WORD_BITS = {"_bloom_words": (0, 6), "_bloom_more_words": (12, 18)}


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over a column's values and the words associated with each value."""

    blocks: DataFrame
    column: str
    size: int

    @classmethod
    def build(
        cls, members: DataFrame, column: str, words_col: str, expected_count: int
    ) -> "BloomFilter":
        """Build a filter on ``column`` and the ``words_col`` array, sized for ``expected_count`` members."""
        num_blocks = min(_MAX_BLOCKS, expected_count // _MEMBERS_PER_BLOCK + 1)
        masks = {
            field: _bit_mask_sql(column, shifts)
            for field, shifts in _MEMBER_BITS.items()
        } | {
            field: f"aggregate(`{words_col}`, 0L, (bits, word) -> bits | {_bit_mask_sql('word', shifts)})"
            for field, shifts in _WORD_BITS.items()
        }
        blocks = members.groupBy(
            _block_index(column, num_blocks).alias("_bloom_block")
        ).agg(*[bit_or(expr(mask)).alias(field) for field, mask in masks.items()])
        return cls(materialize(blocks), column, num_blocks)

    def sift(self, df: DataFrame, words_col: str) -> DataFrame:
        """Keep rows whose key is in the filter, and prune ``words_col`` to that key's words.

        Both rows and words may include false positives, but there are no false negatives.
        """
        matches_block = _block_index(self.column, self.size) == col("_bloom_block")
        join_condition = matches_block & expr(
            _all_bits_set_sql(self.column, _MEMBER_BITS)
        )
        filtered_words = expr(
            f"filter(`{words_col}`, word -> {_all_bits_set_sql('word', _WORD_BITS)})"
        )
        candidates = df.join(broadcast(self.blocks), join_condition)
        return candidates.withColumn(words_col, filtered_words).select(*df.columns)


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_mask_sql(column: str, shifts: tuple[int, ...]) -> str:
    """Build the SQL for a value's bit mask, using a different hash than the block index."""
    return " | ".join(f"(1L << (hash(`{column}`) >> {shift}))" for shift in shifts)


def _all_bits_set_sql(column: str, fields: dict[str, tuple[int, ...]]) -> str:
    """Build a SQL predicate that checks whether all of a value's bits are set.

    Testing one bit at a time lets it short-circuit, so most non-members are hashed only once.
    """
    return " AND ".join(
        f"({field} & {_bit_mask_sql(column, (shift,))}) != 0"
        for field, shifts in fields.items()
        for shift in shifts
    )
