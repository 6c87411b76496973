"""Helpers to compute reference link counts and clusters from an adjacency matrix, and to measure link search cost."""

from __future__ import annotations

import numpy as np

from tierhouse.llm import tiles


def compute_expected_clusters(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return each row's id, its link count (degree), and the minimum id in its connected component."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (expanded := reachable.astype(np.float32) @ reachable.astype(np.float32) > 0)
        != reachable
    ).any():
        reachable = expanded
    min_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), min_ids))


def track_tile_input_counts(monkeypatch) -> list[int]:
    """Patch tile assignment and return a list that records how many rows each link search sends to its tiles."""
    counts = []
    original_assign_tiles = tiles._places_in_tiles

    def assign_and_count(*args):
        counts.append((assignments_df := original_assign_tiles(*args)).count())
        return assignments_df

    monkeypatch.setattr(tiles, "_places_in_tiles", assign_and_count)
    return counts
