"""Sorted suffix runs, front-coded for the shuffle and merged with a loser tree.

Both steps track the length of each suffix's longest common prefix (LCP) with the previous suffix
(Ng and Kakehi, 2008; Bingmann, Sanders and Schimek, 2020), so those bytes are never sent or
compared again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import zstandard

# A suffix, its left context, and integer metadata identifying its source and destination.
Suffix = tuple[bytes, bytes, Sequence[int]]
# The fields of `Suffix`, preceded by the LCP with the previous suffix.
RunEntry = tuple[int, bytes, bytes, Sequence[int]]

_END_OF_RUN = (-1, b"", b"", ())


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of `a` and `b`, assuming the first `known` bytes already match."""
    min_length = min(len(a), len(b))
    if known == min_length or a[known] != b[known]:
        return known
    diff_bits = int.from_bytes(a[known:min_length]) ^ int.from_bytes(
        b[known:min_length]
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def encode_run(
    suffixes: Sequence[Suffix], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Sort the suffixes and serialize them as a front-coded run."""
    entries, previous = [], b""
    for suffix, before, origin in sorted(suffixes):
        entries.append((common_prefix(previous, suffix), suffix, before, origin))
        previous = suffix
    return pack_run(entries, compressor)


def pack_run(
    entries: Iterable[RunEntry], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Front-code and compress sorted entries, omitting each suffix's LCP with the previous one."""
    metadata, fragments = [], []
    for lcp, suffix, before, origin in entries:
        metadata.append((lcp, len(before), len(suffix) - lcp, *origin))
        fragments += before, suffix[lcp:]
    # Grouping bytes of equal significance makes the integers highly compressible.
    byte_planes = np.array(metadata, "<i8").view(np.uint8).T.tobytes()
    compressed_metadata = compressor.compress(byte_planes)
    header = len(metadata[0]).to_bytes(1) + len(compressed_metadata).to_bytes(4)
    return header + compressed_metadata + compressor.compress(b"".join(fragments))


def decode_run(
    run: bytes, decompressor: zstandard.ZstdDecompressor
) -> Iterator[RunEntry]:
    metadata_end = 5 + int.from_bytes(run[1:5])
    byte_planes = np.frombuffer(decompressor.decompress(run[5:metadata_end]), np.uint8)
    metadata = byte_planes.reshape(8 * run[0], -1).T.copy().view("<i8")
    text = decompressor.decompress(run[metadata_end:])
    offset = 0
    suffix = b""
    for lcp, before_length, tail_length, *origin in metadata.tolist():
        tail_start = offset + before_length
        suffix = suffix[:lcp] + text[tail_start : tail_start + tail_length]
        yield lcp, suffix, text[offset:tail_start], origin
        offset = tail_start + tail_length


def split_run(
    entries: Iterable[RunEntry], partition_func: Callable[[Sequence[int]], int]
) -> dict[int, list[RunEntry]]:
    """Partition a sorted run by each suffix's metadata, without comparing any bytes.

    The LCP of two suffixes is the minimum of the adjacent LCPs between them. A monotonic stack of
    those values answers this range minimum query by binary search.
    """
    partitions = defaultdict(list)
    last_index = {}
    index_stack = []
    lcp_stack = []
    for i, (lcp, suffix, before, origin) in enumerate(entries):
        while lcp_stack and lcp_stack[-1] >= lcp:
            del index_stack[-1], lcp_stack[-1]
        index_stack.append(i)
        lcp_stack.append(lcp)
        partition = partition_func(origin)
        partition_lcp = (
            lcp_stack[bisect_right(index_stack, last_index[partition])]
            if partition in last_index
            else 0
        )
        partitions[partition].append((partition_lcp, suffix, before, origin))
        last_index[partition] = i
    return partitions


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """K-way merge sorted runs, yielding each entry with its LCP with the previous output.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along the
    path of the last output, all LCPs are relative to that output, so a longer LCP means a smaller
    suffix. Bytes are compared only when two LCPs are equal, starting from that offset.
    """
    if not runs:
        return
    num_runs = len(runs)
    heads = [next(run, _END_OF_RUN) for run in runs]
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs

    def compare_at_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        """Compare `run` with the run stored at `node`, store the loser and return the winner."""
        stored_run = losers[node]
        stored_lcp = loser_lcps[node]
        if stored_lcp > lcp:
            losers[node], loser_lcps[node] = run, lcp
            return stored_run, stored_lcp
        if stored_lcp == lcp >= 0:
            run_suffix = heads[run][1]
            stored_suffix = heads[stored_run][1]
            loser_lcps[node] = pair_lcp = common_prefix(run_suffix, stored_suffix, lcp)
            if (
                stored_suffix[pair_lcp : pair_lcp + 1]
                < run_suffix[pair_lcp : pair_lcp + 1]
            ):
                losers[node] = run
                return stored_run, lcp
        return run, lcp

    winners = [(0, 0)] * num_runs + [(run, head[0]) for run, head in enumerate(heads)]
    for node in range(num_runs - 1, 0, -1):
        losers[node], loser_lcps[node] = winners[2 * node]
        winners[node] = compare_at_node(node, *winners[2 * node + 1])

    run, lcp = winners[1]
    while lcp >= 0:
        _, suffix, before, origin = heads[run]
        yield lcp, suffix, before, origin
        heads[run] = head = next(runs[run], _END_OF_RUN)
        lcp, node = head[0], (run + num_runs) >> 1
        while node:
            if loser_lcps[node] >= lcp:
                run, lcp = compare_at_node(node, run, lcp)
            node >>= 1
