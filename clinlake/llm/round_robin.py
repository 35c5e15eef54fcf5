"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) of token queues, with random access to any round.

In each round, every queue is credited its quantum and sends as many whole tokens as its credit allows. The remainder,
its deficit, carries over to the next round. The quanta sum to one window and are reallocated whenever a queue is
exhausted. Credit grows linearly between reallocations, so a task can compute the exact deficits carried over from all
earlier windows and partitions without waiting for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clinlake.llm.arrays import ranges

# Fixed-point credit units per token. Integer arithmetic ensures that every task computes identical results.
UNITS = 1 << 14
_ROUNDS_PER_BATCH = 8_192


@dataclass(frozen=True)
class Schedule:
    """A schedule whose phase p starts at ``first_rounds[p]`` with cumulative ``credits[p]``, adding ``quanta[p]`` per round.

    ``totals`` holds the queue lengths. There are at most as many phases as queues.
    """

    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> Schedule:
        totals = np.array(totals, np.int64)
        weights = np.array(weights, float)
        first_rounds, credits, quanta = [], [], []
        elapsed_rounds = 0
        credit = np.zeros(len(totals), np.int64)
        while (is_active := credit < totals * UNITS).any():
            shares = weights / weights[is_active].sum()
            quantum = np.where(
                is_active, np.maximum(np.rint(shares * window * UNITS), 1), 0
            ).astype(np.int64)
            first_rounds.append(elapsed_rounds)
            credits.append(credit)
            quanta.append(quantum)
            phase_rounds = _ceil_div(
                (totals * UNITS - credit)[is_active], quantum[is_active]
            ).min()
            elapsed_rounds = elapsed_rounds + phase_rounds
            credit = credit + phase_rounds * quantum
        return cls(totals, np.array(first_rounds), np.array(credits), np.array(quanta))

    def place(
        self, queue: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split one queue's token ranges into segments at round boundaries.

        Returns each segment's source range index, start offset in the queue, length, and position in the
        interleaved output stream.
        """
        first_round = self._round_of(queue, starts)
        last_round = self._round_of(queue, ends - 1)
        # A queue with a quantum below one token skips rounds, so split its ranges by token instead of by round.
        by_token = ends - starts <= last_round - first_round
        counts = np.where(by_token, ends - starts, last_round - first_round + 1)
        index = np.repeat(np.arange(len(starts)), counts)
        step = ranges(0, counts)
        starts, ends, rounds, by_token = (
            starts[index],
            ends[index],
            first_round[index] + step,
            by_token[index],
        )
        starts[by_token] += step[by_token]
        ends[by_token], rounds[by_token] = starts[by_token] + 1, self._round_of(
            queue, starts[by_token]
        )

        batches = np.array_split(rounds, len(rounds) // _ROUNDS_PER_BATCH + 1)
        sent_before, sent_after, sent_by_others = np.hstack(
            [self._turns(queue, batch) for batch in batches]
        )
        starts, ends = np.maximum(starts, sent_before), np.minimum(ends, sent_after)
        return tuple(
            values[ends > starts]
            for values in (index, starts, ends - starts, starts + sent_by_others)
        )

    def _turns(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return cumulative tokens sent by ``queue`` before and after each turn, and by the other queues at that point."""
        before = self._sent(rounds)
        after = self._sent(rounds + 1)
        sent_by_others = after[:, :queue].sum(axis=1) + before[:, queue + 1 :].sum(
            axis=1
        )
        return np.stack([before[:, queue], after[:, queue], sent_by_others])

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens sent by each queue before each of the given rounds."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.first_rounds[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit // UNITS, self.totals)

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        required_credit = (token_offsets + 1) * UNITS
        phase = np.searchsorted(self.credits[:, queue], required_credit) - 1
        return (
            self.first_rounds[phase]
            + _ceil_div(
                required_credit - self.credits[phase, queue], self.quanta[phase, queue]
            )
            - 1
        )


def _ceil_div(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return -(-dividends // divisors)
