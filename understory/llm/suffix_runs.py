"""Front coding and k-way merging of sorted strings with a longest common prefix (LCP) loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    left, right = left[known:end], right[known:end]
    if left == right:
        return end
    diff_bits = int.from_bytes(left) ^ int.from_bytes(right)
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its LCP length with the previous string and its remaining bytes."""
    shared, tails, previous = [], [], b""
    for string in strings:
        shared.append(common_prefix(previous, string))
        tails.append(string[shared[-1] :])
        previous = string
    return shared, tails


def front_decode(shared: Iterable[int], tails: Iterable[bytes]) -> Iterator[bytes]:
    """Decode the output of :func:`front_code` back into the original strings."""
    string = b""
    for lcp, tail in zip(shared, tails):
        string = string[:lcp] + tail
        yield string


def merge_runs(runs: Sequence[Iterable[tuple[int, bytes, object]]]) -> Iterator[tuple]:
    """Merge sorted, front-coded runs of (lcp, tail, payload) into (lcp, string, payload).

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. A
    run's next string follows the string just emitted, so its front code and the nodes on its path
    to the root are all relative to that string. The longer LCP therefore wins without a string
    comparison, and ties are broken by the bytes after the prefix. Bytes already known to be equal
    are never compared again.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    cursors = [iter(run) for run in runs] + [iter(())] * (num_leaves - len(runs))
    heads = [b""] * num_leaves
    payloads = [None] * num_leaves
    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves

    def advance(run: int) -> int:
        lcp, tail, payloads[run] = next(cursors[run], (EXHAUSTED, b"", None))
        heads[run] = heads[run][:lcp] + tail
        return lcp

    def update_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        other_run = losers[node]
        other_lcp = loser_lcps[node]
        if other_lcp > lcp:
            losers[node], loser_lcps[node] = run, lcp
            return other_run, other_lcp
        if other_lcp == lcp != EXHAUSTED:
            pair_lcp = loser_lcps[node] = common_prefix(
                heads[run], heads[other_run], lcp
            )
            if (
                heads[other_run][pair_lcp : pair_lcp + 1]
                < heads[run][pair_lcp : pair_lcp + 1]
            ):
                losers[node] = run
                return other_run, lcp
        return run, lcp

    def build_subtree(node: int) -> tuple[int, int]:
        if node >= num_leaves:
            return node - num_leaves, advance(node - num_leaves)
        losers[node], loser_lcps[node] = build_subtree(2 * node + 1)
        return update_node(node, *build_subtree(2 * node))

    run, lcp = build_subtree(1)
    while lcp != EXHAUSTED:
        yield lcp, heads[run], payloads[run]
        lcp, node = advance(run), (num_leaves + run) >> 1
        while node:
            if loser_lcps[node] >= lcp:
                run, lcp = update_node(node, run, lcp)
            node >>= 1
