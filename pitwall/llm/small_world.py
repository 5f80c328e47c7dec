"""Hierarchical navigable small-world graphs, built and searched for whole blocks of vectors at a time."""

from __future__ import annotations

import numpy as np

DEGREE = 16
LAYER_RATIO = 16
TOP_ROWS = 64
BUILD_BEAM = 48
BATCH = 512


def layer_sizes(rows: int) -> list[int]:
    """Rows of each layer from the bottom up: every layer holds the first sixteenth of the one below."""
    sizes = [rows]
    while sizes[-1] > TOP_ROWS:
        sizes.append(max(1, sizes[-1] // LAYER_RATIO))
    return sizes


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best rows found for each query, best first, and their similarities (-inf where there are fewer)."""
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    closed = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True  # -1 stands for no row
    active, new = np.arange(len(queries)), entries
    while active.size:
        fresh = ~seen[active[:, None], new]
        seen[active[:, None], new] = True
        found = np.where(fresh, np.einsum("qd,qed->qe", queries[active], vectors[new]), -np.inf)
        all_ids = np.concatenate([ids[active], new], axis=1)
        all_near = np.concatenate([near[active], found], axis=1)
        all_closed = np.concatenate([closed[active], ~fresh], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        ids[active], near[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_near, best, 1)
        closed[active] = np.take_along_axis(all_closed, best, 1)
        waiting = ~closed[active]
        active, following = active[waiting.any(axis=1)], waiting.argmax(axis=1)[waiting.any(axis=1)]
        closed[active, following] = True
        new = links[ids[active, following]]
    return np.where(np.isfinite(near), ids, -1), near


def choose_links(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, best first, those not closer to a chosen one than to the row; then the best others."""
    ids, near = ids[:, :3 * most], near[:, :3 * most]
    valid = np.isfinite(near)
    own = vectors[np.where(valid, ids, 0)]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        rival = np.where(chosen[:, :k], between[:, k, :k], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, k] = valid[:, k] & (rival < near[:, k]) & (chosen.sum(axis=1) < most)
    order = np.argsort(2 * ~valid + ~chosen, axis=1, kind="stable")[:, :most]
    picked = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(ids, order, 1), -1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of each layer from the bottom up, for unit vectors in an order that is as good as random."""
    layers: list[np.ndarray] = []
    for rows in reversed(layer_sizes(len(vectors))):
        links = np.full((rows, 2 * DEGREE), -1)
        for start in range(0, rows, BATCH):
            end = min(start + BATCH, rows)
            part = vectors[start:end]
            within = part @ part.T
            np.fill_diagonal(within, -np.inf)
            top = np.argsort(-within, axis=1)[:, :BUILD_BEAM]
            ids, near = top + start, np.take_along_axis(within, top, 1)
            if start:
                entries = descend(vectors, layers, part, start)
                older, older_near = beam_search(vectors, links[:start], part, entries, BUILD_BEAM)
                ids, near = np.concatenate([ids, older], axis=1), np.concatenate([near, older_near], axis=1)
                best = np.argsort(-near, axis=1, kind="stable")
                ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            links[start:end, :DEGREE] = choose_links(vectors, ids, near, DEGREE)
            _link_back(vectors, links, start, end)
        layers.insert(0, links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, below: int) -> np.ndarray:
    """Entry rows for the next layer down, from a narrow search of each layer above; only rows before ``below``."""
    entries = np.tile(np.arange(min(TOP_ROWS, below, len(vectors))), (len(queries), 1))
    for links in reversed(layers):
        entries, _ = beam_search(vectors, links, queries, np.where(entries < len(links), entries, -1), 8)
    entries = np.where(entries < below, entries, -1)
    return np.where((entries >= 0).any(axis=1, keepdims=True), entries, np.where(np.arange(entries.shape[1]) == 0, 0, -1))


def _link_back(vectors: np.ndarray, links: np.ndarray, start: int, end: int) -> None:
    """Add links from the neighbours of rows start..end back to them, and choose anew where there are too many."""
    sources = np.repeat(np.arange(start, end), DEGREE)
    targets = links[start:end, :DEGREE].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    near = np.einsum("ed,ed->e", vectors[sources], vectors[targets])
    order = np.lexsort((-near, targets))
    sources, targets = sources[order], targets[order]
    rows, first = np.unique(targets, return_index=True)
    place = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
    fits = place < links.shape[1]
    new = np.full((len(rows), links.shape[1]), -1)
    new[np.searchsorted(rows, targets[fits]), place[fits]] = sources[fits]
    for i in range(0, len(rows), BATCH):
        own = rows[i:i + BATCH]
        ids = np.sort(np.concatenate([links[own], new[i:i + BATCH]], axis=1), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("qd,qed->qe", vectors[own], vectors[ids]), -np.inf)
        best = np.argsort(-near, axis=1, kind="stable")
        links[own] = choose_links(vectors, np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1), links.shape[1])


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Approximate nearest rows of each query, best first."""
    entries = descend(vectors, layers[1:], queries, len(vectors))
    return beam_search(vectors, layers[0], queries, entries, beam)
