"""Front coding of sorted string runs, and a k-way merge using an LCP-aware loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020). ``lcp``
is the length of the longest common prefix (LCP) of a string and its predecessor.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel for an exhausted run. Its LCP is below that of any string, so it loses every comparison.
_END_OF_RUN = (b"", -1)


def common_prefix_lengths(strings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the ``lcp`` of each row of a padded byte matrix, given the unpadded row ``sizes``."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return np.minimum(mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))


def front_code(strings: np.ndarray, sizes: np.ndarray, lcps: np.ndarray) -> bytes:
    """Strip the prefix each row shares with the previous row and concatenate the remainders."""
    positions = np.arange(strings.shape[1], dtype=np.int16)
    starts = lcps.astype(np.int16)[:, None]
    ends = sizes.astype(np.int16)[:, None]
    return strings[(positions >= starts) & (positions < ends)].tobytes()


def front_decode(
    tails: bytes, sizes: np.ndarray, lcps: np.ndarray
) -> Iterator[tuple[bytes, int]]:
    """Decode a front-coded run, yielding ``(string, lcp)`` pairs."""
    string, start = b"", 0
    for lcp, end in zip(lcps.tolist(), np.cumsum(sizes - lcps).tolist()):
        string = string[:lcp] + tails[start:end]
        start = end
        yield string, lcp


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> tuple[list[int], list[int]]:
    """Merge sorted runs and return each string's run index and new ``lcp``, in sorted order.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along
    the path of the last output string, all LCPs are relative to that string, as is the ``lcp`` of
    the next string in its run. The candidate with the longer LCP therefore sorts first. Characters
    are only compared on a tie, starting after the common prefix.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    runs = [*runs, *[iter(())] * (num_leaves - len(runs))]
    paths = [
        [(num_leaves + run) >> level for level in range(1, num_leaves.bit_length())]
        for run in range(num_leaves)
    ]
    # Seed each run with an empty string. These tie, so any initial tree is valid, and pop first.
    heads = [b""] * num_leaves
    node_lcps = [0] * num_leaves
    losers = [0] * num_leaves
    for run in range(1, num_leaves):
        losers[(num_leaves + run) // (2 * (run & -run))] = run

    run_indices, lcps = [], []
    winner, winner_lcp = 0, 0
    started = [False] * num_leaves
    while winner_lcp >= 0:
        if started[winner]:
            run_indices.append(winner)
            lcps.append(winner_lcp)
        started[winner] = True
        heads[winner], winner_lcp = next(runs[winner], _END_OF_RUN)
        for node in paths[winner]:
            loser_lcp = node_lcps[node]
            if loser_lcp > winner_lcp:
                losers[node], winner = winner, losers[node]
                node_lcps[node], winner_lcp = winner_lcp, loser_lcp
            elif loser_lcp == winner_lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                pos = winner_lcp
                try:
                    while winner_head[pos] == loser_head[pos]:
                        pos += 1
                    should_swap = winner_head[pos] > loser_head[pos]
                except IndexError:
                    should_swap = len(winner_head) > len(loser_head)
                node_lcps[node] = pos
                if should_swap:
                    losers[node], winner = winner, losers[node]
    return run_indices, lcps
