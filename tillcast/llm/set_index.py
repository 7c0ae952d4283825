"""Set similarity join within one tile of sets, using index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017.
"""

from collections.abc import Iterator

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def min_overlap(size, other_size, threshold_pct: int):
    """Return the minimum overlap for two sets of these sizes to reach a Jaccard similarity of ``threshold_pct``."""
    return -(-threshold_pct * (size + other_size) // (100 + threshold_pct))


class SetIndex:
    """An inverted index of prefix tokens, with posting lists split into blocks by set size and sorted by position.

    ``tokens`` lists each set's tokens in a single global order. A set's size may also count omitted tokens, which
    occur in no other set and sort before the listed ones.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold_pct: int,
    ):
        self.sizes = sizes
        self.bounds = offsets
        self.percent = threshold_pct
        self.vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.lengths = np.diff(offsets)
        self.span = sizes.max() + 1
        self.smallest_partner = -(-threshold_pct * sizes // 100)
        self.prefixes = self.lengths - self.smallest_partner + 1

        token_set_ids = np.repeat(np.arange(len(sizes)), self.lengths)
        self.holders, self.holder_bounds = token_set_ids[
            np.argsort(self.tokens)
        ], lengths_to_offsets(np.bincount(self.tokens))

        entries = concat_ranges(offsets[:-1], self.prefixes)
        set_ids = token_set_ids[entries]
        keys = self.tokens[entries] * self.span + sizes[set_ids]
        positions = sizes[set_ids] - (offsets[set_ids + 1] - entries)
        order = np.lexsort((positions, keys))
        block_offsets = find_run_offsets(keys[order])
        self.block_keys = keys[order][block_offsets[:-1]]
        self.block_starts = block_offsets[:-1]
        self.entry_keys = (
            np.repeat(np.arange(len(block_offsets) - 1), np.diff(block_offsets))
            * self.span
            + positions[order]
        )
        self.entry_sets, self.entry_tokens = set_ids[order], self.tokens[entries[order]]

    def tokens_of(self, set_id: int) -> np.ndarray:
        """Return the listed tokens of one set as indices into ``vocabulary``."""
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def visit(self, probe: int) -> np.ndarray:
        """Return the index entries to scan for a probe set, in token order.

        The length filter skips whole blocks. The positional filter stops scanning a block once too few tokens remain.
        """
        size = self.sizes[probe]
        prefix = self.tokens_of(probe)[: self.prefixes[probe]]
        remaining = self.lengths[probe] - np.arange(len(prefix))
        max_sizes = np.minimum(
            remaining * (100 + self.percent) // self.percent - size, self.span - 1
        )
        start_blocks = self.block_keys.searchsorted(
            prefix * self.span + self.smallest_partner[probe]
        )
        end_blocks = self.block_keys.searchsorted(
            prefix * self.span + max_sizes, "right"
        )
        blocks = concat_ranges(start_blocks, np.maximum(end_blocks - start_blocks, 0))
        set_sizes = self.block_keys[blocks] % self.span
        starts = self.block_starts[blocks]
        max_positions = set_sizes - min_overlap(size, set_sizes, self.percent)
        return concat_ranges(
            starts,
            self.entry_keys.searchsorted(blocks * self.span + max_positions, "right")
            - starts,
        )

    def candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets for a probe and the first token that each shares with it."""
        entries = self.visit(probe)
        first_hits = np.full(len(self.sizes), len(entries))
        np.minimum.at(first_hits, self.entry_sets[entries], np.arange(len(entries)))
        candidate_ids = np.flatnonzero(first_hits < len(entries))
        return candidate_ids, self.entry_tokens[entries[first_hits[candidate_ids]]]

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        starts = self.holder_bounds[tokens]
        set_ids = self.holders[
            concat_ranges(starts, self.holder_bounds[tokens + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self.sizes))

    def join(
        self, assigned_tokens: np.ndarray, n_left: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with the later, similar sets whose first shared token is in ``assigned_tokens``.

        If ``n_left`` is set, only join the first ``n_left`` sets against the rest. When a set is close to one already
        processed, its overlap counts are updated incrementally from the cached ones, using the tokens that differ.
        """
        is_assigned = np.zeros(len(self.vocabulary), bool)
        is_assigned[self.vocabulary.searchsorted(assigned_tokens)] = True
        overlap_cache = {}
        nearest_cached = np.full(len(self.sizes), -1)
        min_distances = self.lengths.copy()
        for probe in range(n_left or len(self.sizes) - 1):
            candidate_ids, first_tokens = self.candidates(probe)
            candidate_ids = candidate_ids[
                is_assigned[first_tokens] & (candidate_ids >= max(probe + 1, n_left))
            ]
            if not len(candidate_ids):
                continue
            probe_tokens = self.tokens_of(probe)
            if nearest_cached[probe] < 0:
                overlap_counts = self.overlaps(probe_tokens)
            else:
                cached_tokens = self.tokens_of(nearest_cached[probe])
                added = np.setdiff1d(probe_tokens, cached_tokens, True)
                removed = np.setdiff1d(cached_tokens, probe_tokens, True)
                overlap_counts = (
                    overlap_cache[nearest_cached[probe]]
                    + self.overlaps(added)
                    - self.overlaps(removed)
                )
            overlap_cache[probe] = overlap_counts
            distances = self.lengths + len(probe_tokens) - 2 * overlap_counts
            nearest_cached[distances < min_distances] = probe
            min_distances = np.minimum(min_distances, distances)
            yield probe, candidate_ids[
                overlap_counts[candidate_ids]
                >= min_overlap(
                    self.sizes[probe], self.sizes[candidate_ids], self.percent
                )
            ]
