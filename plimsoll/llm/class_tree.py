"""A frequency-based class hierarchy with one leaf per outcome.

Outcomes are indexed by descending mass. Each class covers a range of outcomes and is recursively
split into children of roughly equal mass. Frequent outcomes therefore have short paths, and the
rarest outcomes determine the tree depth.

Classes of the same size with equally likely outcomes split identically and share one stored subtree
shape, so the tables grow with the number of distinct masses rather than the number of outcomes.
"""

import math
from collections.abc import Iterator

import numpy as np

from plimsoll.llm.ragged import lengths_to_offsets

_LEAF = -1


class ClassTree:
    """A class tree with branching factor ``width``.

    ``masses`` must be in descending order. ``repeats[i]`` is the number of outcomes with ``masses[i]``.
    """

    def __init__(self, masses: np.ndarray, repeats: np.ndarray, width: int) -> None:
        if width < 2:
            raise ValueError(f"a class needs room for at least 2 members, not {width}")
        self.width, self.size = width, int(repeats.sum())
        self._firsts = lengths_to_offsets(repeats).astype(np.float64)
        self._mass_before = lengths_to_offsets(masses * repeats).astype(np.float64)

        shapes = []
        self._root = self._shape(0, self.size, shapes, {})
        offsets, child_masses, child_shapes = (
            np.array(shapes, np.int64).reshape(-1, 3, width).swapaxes(0, 1)
        )
        self._starts = offsets.ravel()
        self._below = child_shapes.ravel()
        self._keys = (np.arange(len(offsets))[:, None] * self.size + offsets).ravel()
        priors = child_masses / child_masses.sum(axis=1, keepdims=True)
        self.biases = np.log(
            priors, out=np.full(priors.shape, -np.inf), where=priors > 0
        ).astype(np.float32)

    def levels(self, outcomes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree level, starting at the root, with one row per outcome.

        Each row is (class id, row index into ``biases``, child index), or all -1 once the outcome has
        reached its leaf.
        """
        indices = np.arange(len(outcomes))
        offsets = outcomes
        shape_ids = np.full(len(outcomes), self._root)
        depth = 0
        while len(active := np.flatnonzero(shape_ids != _LEAF)):
            indices = indices[active]
            offsets = offsets[active]
            shape_ids = shape_ids[active]
            slots = (
                self._keys.searchsorted(shape_ids * self.size + offsets, "right") - 1
            )
            class_ids = depth * self.size + outcomes[indices] - offsets
            level = np.full((len(outcomes), 3), -1)
            level[indices] = np.column_stack(
                [class_ids, shape_ids, slots - shape_ids * self.width]
            )
            yield level
            offsets = offsets - self._starts[slots]
            shape_ids = self._below[slots]
            depth = depth + 1

    def _shape(
        self, start: int, end: int, shapes: list, uniform_cache: dict[int, int]
    ) -> int:
        """Build the subtree shape for a range and return its index in ``shapes``.

        ``uniform_cache`` memoizes shape indices by range size for ranges whose outcomes have equal mass.
        """
        if end - start <= 1:
            return _LEAF
        is_uniform = end <= self._firsts[self._firsts.searchsorted(start, "right")]
        if is_uniform and end - start in uniform_cache:
            return uniform_cache[end - start]
        bounds = self._split(start, end)
        child_shapes = [
            self._shape(*bounds[i : i + 2], shapes, uniform_cache)
            for i in range(self.width)
        ]
        child_masses = np.diff(np.interp(bounds, self._firsts, self._mass_before))
        shapes.append(
            (np.subtract(bounds[:-1], start), np.rint(child_masses), child_shapes)
        )
        if is_uniform:
            uniform_cache[end - start] = len(shapes) - 1
        return len(shapes) - 1

    def _split(self, range_start: int, end: int) -> list[int]:
        """Return a range's child boundaries, using powers of ``width`` as sizes to fill their slots."""
        bounds = [range_start]
        for free_slots in range(self.width, 1, -1):
            start, size = bounds[-1], 1
            if end - start > free_slots:
                start_mass, end_mass = np.interp(
                    [start, end], self._firsts, self._mass_before
                )
                target_size = (
                    np.interp(
                        start_mass + (end_mass - start_mass) / free_slots,
                        self._mass_before,
                        self._firsts,
                    )
                    - start
                )
                size = self.width ** round(math.log(max(target_size, 1), self.width))
            bounds.append(min(start + size, end))
        return [*bounds, end]
