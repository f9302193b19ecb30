"""Deficit round-robin scheduling of token queues, with random access to any round.

Each round credits every queue with its quantum. The queue sends as many whole tokens as its credit
allows and carries the remainder as its deficit. After any number of rounds, the tokens sent are the
integer part of its cumulative credit and the deficit is the fractional part. A task can therefore
compute the deficits without replaying earlier rounds, whichever partitions hold their tokens.
"""

import numpy as np

from loanmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class WeightedRoundRobin:
    """A schedule that interleaves tokens from several queues into one stream.

    Each round sends about `tokens_per_round` tokens, split by weight, with at least one per active
    queue. When a queue is exhausted, a new phase splits the round among the remaining queues.

    Args:
        sizes: the number of tokens in each queue.
        weights: the weight of each queue. Must be positive for non-empty queues.
    """

    def __init__(
        self, sizes: np.ndarray, weights: np.ndarray, tokens_per_round: int
    ) -> None:
        self._sizes = sizes
        self._rounds = 0
        first_rounds, phase_credits, quanta = [], [], []
        credit = np.zeros(len(sizes))
        while (is_active := credit < sizes).any():
            quantum = np.maximum(
                tokens_per_round * weights / weights[is_active].sum(), 1
            )
            first_rounds.append(self._rounds)
            phase_credits.append(credit)
            quanta.append(quantum)
            n_rounds = int(np.ceil((sizes - credit) / quantum)[is_active].min())
            credit = credit + n_rounds * quantum
            self._rounds += n_rounds
        self._first_rounds = np.array(first_rounds)
        self._earnings = np.array(phase_credits)
        self._quanta = np.array(quanta)

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has sent after the given number of rounds."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        rounds_in_phase = rounds - self._first_rounds[phase]
        credit = (
            self._earnings[phase, queue] + rounds_in_phase * self._quanta[phase, queue]
        )
        return np.minimum(credit.astype(np.int64), self._sizes[queue])

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split token ranges of the given queues into one segment per round.

        Returns:
            For each segment, the index of its input range, its start offset in the queue, its
            length, and its offset in the merged stream.
        """
        first_rounds = self._round_of(queues, starts)
        counts = self._round_of(queues, ends - 1) - first_rounds + 1
        range_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
        rounds = concat_ranges(first_rounds, counts)
        queue = queues[range_idx]
        start = np.maximum(self.sent(queue, rounds), starts[range_idx])
        end = np.minimum(self.sent(queue, rounds + 1), ends[range_idx])
        stream_offset = start.copy()
        for other in range(len(self._sizes)):
            stream_offset += np.where(
                other == queue, 0, self.sent(other, rounds + (other < queue))
            )
        is_sent = start < end
        return (
            range_idx[is_sent],
            start[is_sent],
            (end - start)[is_sent],
            stream_offset[is_sent],
        )

    def _round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find the zero-based round that sends each token, using a bitwise binary search."""
        rounds = np.zeros_like(positions)
        for bit in reversed(range(self._rounds.bit_length())):
            candidate = rounds + 2**bit
            rounds = np.where(
                self.sent(queues, candidate) <= positions, candidate, rounds
            )
        return rounds
