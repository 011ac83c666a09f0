"""Improving the waves of one bounded group of users by gain, inside a task.

The group sees everyone else as standing still, and answers for its own share of each wave's room: with g groups, its
changes to a wave's load count g times. As the penalty on uneven loads is convex, groups that each do no harm to the
balance in that view do none together. Moves that need more than that share are only proposed, to be admitted against
the room that the waves really have.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors then need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What staying in the current wave is worth, in delegations. It settles ties, so that no one moves without a reason.
_ORIGINAL_WAVE_BONUS = 1e-4

# Multiples of the price of imbalance. A search that starts low can pass through uneven plans to reach better ones.
_SCHEDULES = ((1, 1000), (0.003, 0.03, 0.3, 1, 1000))

_EPSILON = 1e-9


@dataclass(frozen=True)
class PlanBalance:
    """The state of the whole plan: `totals` of heads and bytes by wave, and its number of delegation `pairs`."""

    totals: np.ndarray
    pairs: int
    tolerance: float

    @property
    def price(self) -> float:
        """Exceeding the tolerance by a tenth of a wave costs as much as splitting a quarter of all delegations."""
        return 2.5 * max(self.pairs, 1)

    def in_waves(self, amounts: np.ndarray) -> np.ndarray:
        """Heads and bytes in units of an even wave."""
        return amounts / np.maximum(self.totals.mean(axis=0), _EPSILON)

    def deviations(self) -> np.ndarray:
        """How far each wave is from even."""
        return self.in_waves(self.totals - self.totals.mean(axis=0))

    def room(self) -> np.ndarray:
        """For each wave, the heads and bytes that it can take in, and those it can give up, within the tolerance."""
        even = self.totals.mean(axis=0)
        slack = even * (self.tolerance + _EPSILON / 2)
        surplus = self.totals - even
        return np.maximum(np.hstack([slack - surplus, slack + surplus]), 0)

    def penalty(self, deviations: np.ndarray) -> np.ndarray:
        """0 for a wave within the tolerance, and growing ever faster beyond it."""
        excess = np.maximum(np.abs(deviations) - (self.tolerance + _EPSILON), 0)
        return np.einsum("...r,...r", excess, excess + 1)

    def badness(self, deviations: np.ndarray, splits: float) -> tuple[bool, float]:
        """Sorts plans: any balanced one comes before any other, and then the splits and the priced imbalance decide."""
        penalty = self.penalty(deviations).sum()
        return bool(penalty > 0), splits + self.price * penalty


class RebalanceGroup:
    """One of `groups` groups. Waves are given by their position in the plan's list of waves.

    `users` has `guid`, `clusters`, `home`, `wave` and `size_bytes`. `ties` has the `pairs` of a `guid` with either a
    `peer` in the group, given from one of the two ends, or all other peers in a `peer_wave`.
    """

    def __init__(
        self, users: pa.Table, ties: pa.Table, balance: PlanBalance, groups: int
    ):
        self._users = users.sort_by("guid")
        self._balance = balance
        self._groups = groups
        self._start = self._users["wave"].to_numpy()
        self._everyone = np.arange(len(users))
        clusters = (
            self._users["clusters"]
            .combine_chunks()
            .flatten()
            .dictionary_encode()
            .indices
        )
        self._levels = clusters.to_numpy().reshape(len(users), -1).T[::-1]
        self._loads = groups * balance.in_waves(
            np.column_stack([np.ones(len(users)), self._users["size_bytes"]])
        )

        ties = ties.append_column(
            "user", pc.index_in(ties["guid"], self._users["guid"])
        )
        inside, outside = (
            ties.filter(pc.field(name).is_valid()) for name in ("peer", "peer_wave")
        )
        ends = np.array(
            [inside["user"], pc.index_in(inside["peer"], self._users["guid"])], np.int64
        )
        ends = np.hstack([ends, ends[::-1]])
        in_order = np.lexsort(ends[::-1])
        self._ends = ends[:, in_order]
        self._pairs = np.tile(inside["pairs"].to_numpy(), 2)[in_order]
        self._pull = np.zeros((len(users), len(balance.totals)))
        self._pull[outside["user"].to_numpy(), outside["peer_wave"].to_numpy()] = (
            outside["pairs"].to_numpy()
        )
        self._pull[
            self._everyone, self._users["home"].to_numpy()
        ] += _ORIGINAL_WAVE_BONUS

    def improved(self) -> pa.Table:
        """The users in the best waves found. Those are never worse or less even than now."""
        candidates = [self._start]
        for schedule in _SCHEDULES:
            waves = self._start
            for multiple in schedule:
                waves = self._settle(
                    waves, multiple * self._balance.price / self._groups
                )
                candidates.append(waves)
        penalties = [
            self._balance.penalty(self._deviations(waves)).sum() for waves in candidates
        ]
        no_less_even = (
            waves
            for waves, penalty in zip(candidates, penalties, strict=True)
            if penalty <= penalties[0]
        )
        best = pa.array(min(no_less_even, key=self._badness), pa.int32())
        return self._users.drop_columns("wave").append_column("wave", best)

    def proposals(self) -> pa.Table:
        """The users who would gain by a `new_wave`, with their `move` and its `gain` per head.

        Movers who are tied to each other make one move, so its gain holds whichever of the group's others are made.
        """
        waves = self._settle(self._start, _SCHEDULES[0][-1] * self._balance.price)
        moved, (own, other) = waves != self._start, self._ends
        gains = (
            self._pull[self._everyone, waves] - self._pull[self._everyone, self._start]
        )
        mended = (waves[own] == waves[other]).astype(int) - (
            self._start[own] == self._start[other]
        )
        np.add.at(gains, own, moved[own] * mended * self._pairs / (1 + moved[other]))

        leaders, (own, other) = (
            self._everyone.copy(),
            self._ends[:, moved[own] & moved[other]],
        )
        while (leaders[own] > leaders[other]).any():
            np.minimum.at(leaders, own, leaders[other])
        gains = np.bincount(leaders, gains)[leaders] / np.bincount(leaders)[leaders]
        users = self._users.select(["guid", "size_bytes", "wave"])
        users = users.append_column("new_wave", pa.array(waves, pa.int32()))
        users = users.append_column("move", users["guid"].take(leaders)).append_column(
            "gain", pa.array(gains)
        )
        return users.filter(gains > _EPSILON)

    def _deviations(self, waves: np.ndarray) -> np.ndarray:
        deviations = self._balance.deviations()
        moved = waves != self._start
        np.add.at(deviations, waves[moved], self._loads[moved])
        np.subtract.at(deviations, self._start[moved], self._loads[moved])
        return deviations

    def _badness(self, waves: np.ndarray) -> tuple[bool, float]:
        split_inside = self._pairs[np.not_equal(*waves[self._ends])].sum() / 2
        kept_outside = self._pull[self._everyone, waves].sum()
        return self._balance.badness(
            self._deviations(waves), self._groups * (split_inside - kept_outside)
        )

    def _settle(self, waves: np.ndarray, price: float) -> np.ndarray:
        """Move the members that a cluster has in one wave, from the largest clusters down to single users."""
        while True:
            before = waves
            for clusters in self._levels:
                units = np.unique(
                    clusters * len(self._balance.totals) + waves, return_inverse=True
                )[1]
                waves = self._descend(units, waves, price)
            if np.array_equal(waves, before):
                return waves

    def _descend(
        self, unit_of: np.ndarray, waves: np.ndarray, price: float
    ) -> np.ndarray:
        """Keep making the move with the highest gain. The users of a unit share a wave and move as one."""
        units = np.arange(unit_of.max() + 1)
        penalty = self._balance.penalty
        deviations = self._deviations(waves)
        places = np.empty(len(units), np.int64)
        ends = unit_of[self._ends]
        places[unit_of] = waves
        (own, other), pairs = (
            ends[:, ends[0] != ends[1]],
            self._pairs[ends[0] != ends[1]],
        )
        loads = np.zeros((len(units), 2))
        pull = np.zeros((len(units), len(deviations)))
        np.add.at(loads, unit_of, self._loads)
        np.add.at(pull, unit_of, self._pull)
        np.add.at(pull, (own, places[other]), pairs)
        while True:
            now = penalty(deviations)
            leaving = penalty(deviations[places] - loads) - now[places]
            joining = penalty(deviations + loads[:, None]) - now
            gains = (
                pull - pull[units, places, None] - price * (leaving[:, None] + joining)
            )
            gains[units, places] = 0
            unit, wave = np.unravel_index(gains.argmax(), gains.shape)
            if gains[unit, wave] < max(
                _ORIGINAL_WAVE_BONUS / 2, price * _EPSILON / 1000
            ):
                return places[unit_of]
            peers = other[own == unit]
            their_pairs = pairs[own == unit]
            for place, sign in ((places[unit], -1), (wave, 1)):
                deviations[place] += sign * loads[unit]
                np.add.at(pull[:, place], peers, sign * their_pairs)
            places[unit] = wave
