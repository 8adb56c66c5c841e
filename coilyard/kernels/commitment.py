"""Hourly unit commitment for a single grid and day.

Lagrangian relaxation of the load and ramp constraints decouples the plants: given the dual prices, dynamic programming
over the hours finds each plant's optimal schedule. The few plants whose commitment remains uncertain are then optimised
jointly, which both gives a lower bound on the optimal cost and improves a feasible schedule.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np

from coilyard.kernels.simplex import LinearProgram

FREE, OFF, ON = -1, 0, 1
OUTPUT_TOLERANCE = 1e-7

# Maximum subgradient steps per bound, and the weight of the latest step in the subgradient's moving average.
PRICE_STEPS, AVERAGING = 150, 0.08

# Number of plants optimised jointly in each successive attempt to tighten the lower bound.
BOUNDING_PLANTS = (10, 13, 16, 18)

# Local search: plants rescheduled per group, and consecutive groups without improvement before stopping.
IMPROVING_PLANTS, STALE_GROUPS = 8, 4


class Schedule(NamedTuple):
    cost: float = np.inf
    on: np.ndarray | None = None
    outputs: np.ndarray | None = None


@dataclass(frozen=True)
class Day:
    """One day's inputs: hourly ``loads``, ``unit_costs`` by plant and hour, and plant parameters as column vectors."""

    loads: np.ndarray
    unit_costs: np.ndarray
    capacity: np.ndarray
    min_mw: np.ndarray
    ramp_mw: np.ndarray
    operating_cost: np.ndarray
    startup_cost: np.ndarray
    must_run: np.ndarray

    @cached_property
    def undecided(self) -> np.ndarray:
        return np.where(self.must_run, ON, FREE).repeat(len(self.loads), axis=1)

    @cached_property
    def limits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The load balance and ramp constraint matrix over all outputs, with its lower and upper bounds."""
        n_plants, n_hours = self.unit_costs.shape
        ramp_limited = np.flatnonzero(self.ramp_mw < self.capacity)
        ramp_rows = np.kron(
            np.eye(n_plants)[ramp_limited], np.diff(np.eye(n_hours), axis=0)
        )
        ramps = self.ramp_mw[ramp_limited].repeat(n_hours - 1)
        return (
            np.vstack([np.tile(np.eye(n_hours), n_plants), ramp_rows]),
            np.r_[self.loads, -ramps],
            np.r_[self.loads, ramps],
        )

    def merit_order(
        self, states: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return least-cost outputs ignoring ramps, and a mask of hours whose load is met. States may be batched."""
        outputs = (states == ON) * self.min_mw
        order = np.argsort(costs, axis=0, kind="stable")
        hours = np.arange(len(self.loads))
        headroom = ((states != OFF) * self.capacity - outputs)[..., order, hours]
        residual_load = (
            self.loads
            - outputs.sum(axis=-2, keepdims=True)
            - (headroom.cumsum(axis=-2) - headroom)
        )
        outputs[..., order, hours] += residual_load.clip(0, headroom)
        return (
            outputs,
            np.abs(outputs.sum(axis=-2) - self.loads)
            <= OUTPUT_TOLERANCE + 1e-13 * self.loads,
        )

    def dispatch(
        self, states: np.ndarray, surcharge: np.ndarray | float = 0.0
    ) -> np.ndarray | None:
        """Solve economic dispatch under load and ramp constraints. Free plants may produce from 0 to capacity."""
        outputs, is_load_met = self.merit_order(states, self.unit_costs + surcharge)
        if not is_load_met.all():
            return None
        if (np.abs(np.diff(outputs)) <= self.ramp_mw + OUTPUT_TOLERANCE).all():
            return outputs
        constraints, row_min, row_max = self.limits
        lower = np.append((states == ON) * self.min_mw, row_min)
        upper = np.append((states != OFF) * self.capacity, row_max)
        _, outputs = LinearProgram(
            (self.unit_costs + surcharge).ravel(), constraints
        ).solve(lower, upper)
        return None if outputs is None else outputs.reshape(states.shape)

    def complete(
        self, states: np.ndarray, hourly_cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign free states to minimise hourly and switching costs. Return the on flags and each plant's cost."""
        cost_deltas = self._extra_costs(states, hourly_cost)
        switch_cost = self.startup_cost[:, 0]
        on = cost_deltas < 0
        for hour in reversed(range(len(cost_deltas) - 1)):
            on[hour] = cost_deltas[hour] < np.where(
                on[hour + 1], switch_cost, -switch_cost
            )
        return on.T, self._fixed_costs(on.T, hourly_cost)

    def _extra_costs(self, states: np.ndarray, hourly_cost: np.ndarray) -> np.ndarray:
        """Return the minimum cumulative cost of ending on minus that of ending off, by hour and plant."""
        cost_deltas = np.select(
            [states == ON, states == OFF], [-np.inf, np.inf], hourly_cost
        ).T.copy()
        switch_cost = self.startup_cost[:, 0]
        for hour in range(1, len(cost_deltas)):
            cost_deltas[hour] += np.minimum(
                np.maximum(cost_deltas[hour - 1], -switch_cost), switch_cost
            )
        return cost_deltas

    def _fixed_costs(self, on: np.ndarray, hourly_cost: np.ndarray) -> np.ndarray:
        return (on * hourly_cost).sum(axis=1) + (np.diff(on) * self.startup_cost).sum(
            axis=1
        )

    def run(self, on: np.ndarray) -> Schedule:
        outputs = self.dispatch(on)
        if outputs is None:
            return Schedule()
        fixed_cost = self._fixed_costs(on, self.operating_cost).sum()
        return Schedule((self.unit_costs * outputs).sum() + fixed_cost, on, outputs)

    def realise(self, states: np.ndarray, relaxed_outputs: np.ndarray) -> Schedule:
        """Round relaxed outputs to a schedule. An idle plant stays on if that is cheaper than switching twice."""
        is_dispatched = relaxed_outputs > OUTPUT_TOLERANCE
        prices = np.where(is_dispatched, self.unit_costs, 0.0).max(axis=0)
        idle_cost = self.operating_cost + self.min_mw * np.maximum(
            self.unit_costs - prices, 0.0
        )
        candidate = self.run(
            self.complete(np.where(is_dispatched, ON, states), idle_cost)[0]
        )
        return (
            self.run(is_dispatched | (states == ON))
            if candidate.on is None
            else candidate
        )

    def improve(
        self, best: Schedule, prices: np.ndarray, group: np.ndarray
    ) -> Schedule:
        """Reschedule a group of plants. The others keep their commitment and are redispatched to balance the load."""
        states = best.on.astype(int)
        states[group] = self.undecided[group]
        return min(
            best, self.run(self.jointly(states, prices, group)[1] == ON), key=_cost
        )

    def bound(
        self, states: np.ndarray, prices: np.ndarray, best_cost: float, gap: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a Lagrangian lower bound on any completion of ``states``, its dual prices and the averaged on flags.

        Subgradient ascent adjusts the prices of violated constraints, stopping early once ``best_cost`` is proven
        to be within ``gap`` of the bound.
        """
        (constraints, lower, upper), best_bound, step_size, trial_prices = (
            self.limits,
            -np.inf,
            0.3,
            prices,
        )
        avg_on = avg_lhs = 0.0
        for step in range(PRICE_STEPS):
            reduced_costs = self.unit_costs - (trial_prices @ constraints).reshape(
                states.shape
            )
            outputs = np.where(reduced_costs < 0, self.capacity, self.min_mw)
            on, costs = self.complete(
                states, self.operating_cost + reduced_costs * outputs
            )
            dual_value = costs.sum() + trial_prices @ np.where(
                trial_prices > 0, lower, upper
            )
            weight = max(AVERAGING, 1 / (step + 1))
            avg_on = avg_on + weight * (on - avg_on)
            avg_lhs = avg_lhs + weight * (
                constraints @ (on * outputs).ravel() - avg_lhs
            )
            step_size *= 1.2 if dual_value > best_bound else 0.96
            if dual_value > best_bound:
                best_bound, prices = dual_value, trial_prices
            subgradient = (
                np.select(
                    [prices > 0, prices < 0], [lower, upper], avg_lhs.clip(lower, upper)
                )
                - avg_lhs
            )
            if _is_within_gap(best_cost, best_bound, gap) or not subgradient.any():
                break
            trial_prices = prices + step_size * min(
                best_cost - best_bound, abs(best_bound) + 1
            ) * subgradient / (subgradient @ subgradient)
            trial_prices[(lower < upper) & (trial_prices * prices < 0)] = 0.0
        return best_bound, prices, avg_on

    def jointly(
        self, states: np.ndarray, prices: np.ndarray, group: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Optimise a group of plants jointly by dynamic programming over their on/off combinations.

        Load balance is enforced exactly. Ramp constraints stay relaxed at their dual prices, and the other plants'
        fixed costs are prorated. Returns a tighter lower bound and the states with the group's commitment fixed.
        """
        (constraints, lower, upper), n_hours = self.limits, len(self.loads)
        reduced_costs = self.unit_costs - (prices @ constraints).reshape(states.shape)
        cost_deltas = self._extra_costs(
            states,
            self.operating_cost
            + np.minimum(reduced_costs * self.capacity, reduced_costs * self.min_mw),
        )
        switch_prices = cost_deltas.T[:, :-1].clip(
            -self.startup_cost, self.startup_cost
        )
        fixed_costs = self.operating_cost - np.diff(switch_prices, prepend=0, append=0)
        fixed_costs[group], bitmasks = self.operating_cost[group], np.arange(
            2 ** len(group)
        )
        flags = bitmasks[:, None] >> np.arange(len(group)) & 1
        is_relaxed = states == FREE
        is_relaxed[group] = False
        costs = (
            reduced_costs
            + prices[:n_hours]
            + is_relaxed * self.per_mw(np.maximum(fixed_costs, 0))
        )

        def compute_hourly_costs(batch_flags: np.ndarray) -> np.ndarray:
            trial_states = states[None].repeat(len(batch_flags), axis=0)
            trial_states[:, group] = batch_flags[:, :, None]
            outputs, is_feasible = self.merit_order(trial_states, costs)
            is_feasible &= (states[group] != 1 - trial_states[:, group]).all(axis=1)
            incurs_fixed_cost = (trial_states == ON) | is_relaxed & (fixed_costs < 0)
            return np.where(
                is_feasible,
                (outputs * costs + incurs_fixed_cost * fixed_costs).sum(axis=1),
                np.inf,
            )

        path_costs = np.hstack(
            [
                compute_hourly_costs(flags[start : start + 128]).T
                for start in bitmasks[::128]
            ]
        ).copy()
        for hour in range(1, n_hours):
            entry_costs = path_costs[hour - 1]
            for bit, switch_cost in enumerate(self.startup_cost[group, 0]):
                entry_costs = np.minimum(
                    entry_costs, entry_costs[bitmasks ^ 1 << bit] + switch_cost
                )
            path_costs[hour] += entry_costs
        best_states, transition_costs = states.copy(), 0.0
        for hour in reversed(range(n_hours)):
            best_states[group, hour] = flags[
                (path_costs[hour] + transition_costs).argmin()
            ]
            transition_costs = (flags != best_states[group, hour]) @ self.startup_cost[
                group, 0
            ]
        return (
            path_costs[-1].min()
            + (prices * np.where(prices > 0, lower, upper))[n_hours:].sum(),
            best_states,
        )

    def per_mw(self, cost: np.ndarray) -> np.ndarray:
        return cost / np.where(self.capacity > 0, self.capacity, 1.0)


def _cost(found: Schedule) -> float:
    return found.cost


def _is_within_gap(cost: float, bound: float, gap: float) -> bool:
    return bound > -np.inf and cost <= bound + gap * abs(bound) + OUTPUT_TOLERANCE


def schedule(
    day: Day, gap: float
) -> tuple[np.ndarray, np.ndarray, float, float] | None:
    """Return on flags, outputs, total cost and a lower bound within ``gap`` of it; None only if infeasible.

    Uses branch and bound: if the relaxation leaves a wider gap, it branches on the most uncertain plant-hour and
    reprices both subproblems, repeating until the optimality gap is met.
    """
    best = Schedule()
    tiebreaker = count()
    rng = np.random.default_rng(0)
    prorated_cost = day.per_mw(day.operating_cost)
    open_nodes = [(-np.inf, 0, day.undecided, None)]
    while open_nodes and not _is_within_gap(best.cost, open_nodes[0][0], gap):
        parent_bound, _, states, prices = heapq.heappop(open_nodes)
        is_free = states == FREE
        if (relaxed_outputs := day.dispatch(states, is_free * prorated_cost)) is None:
            continue
        best = min(best, day.realise(states, relaxed_outputs), key=_cost)
        is_dispatched = relaxed_outputs > OUTPUT_TOLERANCE
        committed_cost = day.complete(states, (states == ON) * day.operating_cost)[
            1
        ].sum()
        bound = max(
            parent_bound,
            ((day.unit_costs + is_free * prorated_cost) * relaxed_outputs).sum()
            + committed_cost,
        )
        avg_on = is_dispatched / 2
        if not _is_within_gap(best.cost, bound, gap):
            if prices is None:
                marginal_costs = np.where(
                    is_dispatched, day.unit_costs + prorated_cost, 0.0
                ).max(axis=0)
                prices = np.pad(
                    marginal_costs, (0, len(day.limits[0]) - len(marginal_costs))
                )
            dual_bound, prices, avg_on = day.bound(states, prices, best.cost, gap)
            bound = max(bound, dual_bound)
        uncertainty = np.sqrt((avg_on * (1 - avg_on)).clip(0)) * (
            day.operating_cost + day.startup_cost
        )
        ranked_plants = np.argsort(-(uncertainty + is_free).sum(axis=1))
        group_sizes = (
            BOUNDING_PLANTS if states is day.undecided else BOUNDING_PLANTS[:1]
        )
        for size in sorted({min(size, len(ranked_plants)) for size in group_sizes}):
            if _is_within_gap(best.cost, bound, gap):
                break
            joint_bound, joint_states = day.jointly(
                states, prices, ranked_plants[:size]
            )
            bound, stall_count = max(bound, joint_bound), 0
            if (
                joint_bound < np.inf
                and (
                    outputs := day.dispatch(
                        joint_states, (joint_states == FREE) * prorated_cost
                    )
                )
                is not None
            ):
                best = min(best, day.realise(joint_states, outputs), key=_cost)
            while (
                best.on is not None
                and not _is_within_gap(best.cost, bound, gap)
                and stall_count < STALE_GROUPS
            ):
                priorities = (
                    uncertainty.sum(axis=1) + uncertainty.mean()
                ) * rng.exponential(size=len(uncertainty))
                candidate = day.improve(
                    best, prices, np.argsort(-priorities)[:IMPROVING_PLANTS]
                )
                best, stall_count = candidate, (stall_count + 1) * (candidate is best)
        if is_free.any():
            is_below_min = (
                is_dispatched & (relaxed_outputs < day.min_mw) & (best.on is None)
            )
            branch_index = np.select(
                [~is_free, is_below_min], [-np.inf, np.inf], uncertainty
            ).argmax()
            for state in (OFF, ON):
                child_states = np.where(
                    np.arange(states.size).reshape(states.shape) == branch_index,
                    state,
                    states,
                )
                heapq.heappush(
                    open_nodes, (bound, -next(tiebreaker), child_states, prices)
                )
    if best.on is None:
        return None
    return (
        best.on,
        best.outputs,
        best.cost,
        min([best.cost, *(node[0] for node in open_nodes[:1])]),
    )
