"""Growing and applying tree ensembles on the rows of one task.

Spark hands each task the rows of one fit (see :mod:`cohortlens.models.learners`); here NumPy bins
them and grows the trees level by level, all trees of a boosting round or a block of a forest at
once. Trees live in flat arrays, so an ensemble is scored, stored and explained as one table of
nodes, however many rounds it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

BINS = 32
# The least second derivative on either side of a boosted split: that of about 20 undecided rows.
LEAST_CURVATURE = 4.0
# Rows of all trees of a block of a forest together.
BLOCK_ROWS = 8192
CHUNK_CELLS = 1 << 16
# Entries times features that are added up at once.
BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class Trees:
    """Nodes of one or many trees. A row goes to ``left`` if its ``feature`` is at most ``threshold``,
    else to the node after that; a leaf has the feature -1. A row's output is the sum of its
    leaves' ``value`` rows. ``cover`` is the training weight that reached a node. The numbers in the ``nominal``
    features are names without an order: there a row goes to ``left`` unless it has just the ``threshold``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    nominal: tuple[int, ...] = ()

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row of ``x``."""
        out, values = np.zeros((len(x), self.value.shape[1])), np.ascontiguousarray(self.value.T)
        leaves_of = self._leaves_by_bits() or self._leaves_by_steps()
        step = max(1, CHUNK_CELLS // max(len(self.roots), 1))
        for at in range(0, len(x), step):
            node = leaves_of(np.ascontiguousarray(x[at:at + step]))
            for k, value in enumerate(values):
                out[at:at + step, k] = value.take(node, mode="clip").sum(axis=1)
        return out

    def _leaves_by_steps(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the leaf of each row in each tree, going down from the roots."""
        # A leaf leads to itself, so rows that have reached one stay there.
        inner, named = self.feature >= 0, np.isin(self.feature, self.nominal)
        feature, threshold = np.where(inner, self.feature, 0), np.where(inner, self.threshold, np.inf)
        left = np.where(inner, self.left, np.arange(len(inner)))

        def leaves(part: np.ndarray) -> np.ndarray:
            node = np.tile(self.roots, (len(part), 1))
            starts = np.arange(0, part.size, part.shape[1])[:, None]
            while inner.take(node).any():
                found, limit = part.take(feature.take(node) + starts), threshold.take(node)
                right = np.where(named.take(node), found == limit, found > limit) if self.nominal else found > limit
                node = left.take(node) + right
            return node
        return leaves

    def _leaves_by_bits(self) -> Callable[[np.ndarray], np.ndarray] | None:
        """The same for trees of at most 64 leaves, several times faster: each leaf is a bit, and each feature's value rules out
        the leaves on the other side of all splits on it. None for larger trees."""
        trees, levels = np.arange(len(self.roots)), [(self.roots, np.arange(len(self.roots)))]
        tree = np.zeros(len(self.feature), np.int64)
        while len(levels[-1][0]):
            node, trees = levels[-1]
            tree[node] = trees
            split = self.feature[node] >= 0
            levels.append((np.concatenate([self.left[node[split]], self.left[node[split]] + 1]), np.tile(trees[split], 2)))
        reached = np.concatenate([node for node, _ in levels])
        leaf = reached[self.feature[reached] < 0]
        leaf = leaf[np.argsort(tree[leaf], kind="stable")]
        sizes = np.bincount(tree[leaf], minlength=len(self.roots))
        if sizes.max() > 64:
            return None
        place = np.arange(len(leaf)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        below, leaf_at = np.zeros(len(self.feature), np.uint64), np.zeros((len(self.roots), 64), np.int64)
        below[leaf], leaf_at[tree[leaf], place] = np.uint64(1) << place.astype(np.uint64), leaf
        for node, _ in reversed(levels):
            node = node[self.feature[node] >= 0]
            below[node] = below[self.left[node]] | below[self.left[node] + 1]
        inner, tables = reached[self.feature[reached] >= 0], []
        for feature in np.unique(self.feature[inner]):
            node = inner[self.feature[inner] == feature]
            limits, limit = np.unique(self.threshold[node], return_inverse=True)
            # What is left of each tree's leaves where its splits at one limit go left, or right.
            left, right = np.full((2, len(limits) + 1, len(self.roots)), ~np.uint64(0))
            np.bitwise_and.at(left, (limit, tree[node]), ~below[self.left[node] + 1])
            np.bitwise_and.at(right, (limit, tree[node]), ~below[self.left[node]])
            before = np.bitwise_and.accumulate(left if feature in self.nominal else right)
            after = np.bitwise_and.accumulate(left[::-1])[::-1]
            if feature in self.nominal:
                table = right.copy()
                table[:-1] &= after[1:]
            else:
                table = after
            table[1:] &= before[:-1]
            tables.append((feature, limits, table))
        starts = np.arange(0, leaf_at.size, 64)

        def leaves(part: np.ndarray) -> np.ndarray:
            bits = np.tile(below[self.roots], (len(part), 1))
            for feature, limits, table in tables:
                column = part[:, feature]
                at = np.searchsorted(limits, column)
                if feature in self.nominal:
                    at[limits.take(at, mode="clip") != column] = len(limits)
                bits &= table.take(at, axis=0, mode="clip")
            return leaf_at.take(np.bitwise_count(bits - np.uint64(1)) + starts, mode="clip")
        return leaves


def joined(parts: list[Trees]) -> Trees:
    """One ensemble of the trees of all parts."""
    starts = np.cumsum([0, *(len(p.feature) for p in parts)])[:-1]
    moved = [(p.roots + s, p.feature, p.threshold, p.left + s, p.value, p.cover) for p, s in zip(parts, starts)]
    return Trees(*[np.concatenate(c) for c in zip(*moved)], parts[0].nominal)


def bin_edges(x: np.ndarray, bins: int = BINS) -> np.ndarray:
    """For each feature the values that may part its rows, at most ``bins - 1``, filled up with infinity."""
    edges = []
    for column in x.T:
        values = np.unique(column)
        if len(values) > bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:], method="lower"))
        edges.append(values[:-1])
    wide = max(map(len, edges))
    return np.array([np.pad(e, (0, wide - len(e)), constant_values=np.inf) for e in edges])


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The number of each value's bin, with a row for each feature."""
    return np.array([np.searchsorted(e, c) for e, c in zip(edges, x.T)], np.uint8)


@dataclass(frozen=True)
class Binned:
    """Rows as the numbers of their ``bins``, feature by feature, with the ``edges`` between these. ``names`` has, for each nominal feature, the rows' places
    among its sorted values and these values; its bins are all 0. A negative value is a missing name."""

    bins: np.ndarray
    edges: np.ndarray
    names: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(x: np.ndarray, nominal: tuple[int, ...] = ()) -> Binned:
        names = {c: np.unique(x[:, c], return_inverse=True)[::-1] for c in nominal}
        ordered = np.where(np.isin(np.arange(x.shape[1]), nominal), 0.0, x)
        edges = bin_edges(ordered)
        return Binned(binned(ordered, edges), edges, names)


def numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of whole numbers below ``size`` in ascending order, and each number's place among them. They are sorted only where
    they are few for their range."""
    if size > 8 * len(values):
        return np.unique(values, return_inverse=True)
    found = np.zeros(size, bool)
    found[values] = True
    return np.flatnonzero(found), (np.cumsum(found) - 1)[values]


def best_names(node: np.ndarray, place: np.ndarray, values: np.ndarray, sums: np.ndarray, weights: np.ndarray, total: np.ndarray,
               whole: np.ndarray, l2: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes that can part the rows of one name from all others, the place of the best name and what that explains.
    Only names that occur in a node cost anything there."""
    known = values[place] >= 0
    cells, cell = numbered(node[known] * len(values) + place[known], len(total) * len(values))
    owner, w = cells // len(values), np.bincount(cell, weights[known], len(cells))
    other, gain = total[owner] - w, np.zeros(len(cells))
    for s, all_ in zip(sums[known].T, whole.T):
        part = np.bincount(cell, s, len(cells))
        gain += part ** 2 / (w + l2 + 1e-12) + (all_[owner] - part) ** 2 / (other + l2 + 1e-12)
    gain[(w < least) | (other < least)] = -np.inf
    order = np.lexsort((-cells, gain, owner))
    top = order[np.flatnonzero(np.diff(owner[order], append=-1))]
    return owner[top], cells[top] % len(values), gain[top]


def best_split(below: np.ndarray, l2: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """What the best split of each node explains, and its bin. ``below`` has weights and sums up to each bin, the last of which has all."""
    weights = below[0, :, :-1]
    other, gain = below[0, :, -1:] - weights, np.zeros(weights.shape)
    weight, other_weight = weights + l2 + 1e-12, other + l2 + 1e-12
    for part in below[1:]:
        gain += part[:, :-1] ** 2 / weight + (part[:, -1:] - part[:, :-1]) ** 2 / other_weight
    gain[(weights < least) | (other < least)] = -np.inf
    best = gain.argmax(axis=1)
    return gain[np.arange(len(gain)), best], best


def grow(data: Binned, rows: np.ndarray, tree: np.ndarray, amounts: np.ndarray, depth: int, columns: int, rng: np.random.Generator,
         l2: float, least: float, classes: int = 0) -> tuple[Trees, np.ndarray, np.ndarray]:
    """Grow one tree for each number in ``tree``, which names the tree of every entry of ``rows``.

    ``amounts`` are what an entry adds to its node: its weight in the first row, then one sum per output. Entries that weigh 1 and belong
    to one of several ``classes`` each are given by the numbers of these instead, which are counted faster. A node's value is
    the quotient of sums and weight, and splits maximise the sum of squares that the values explain. Each
    node sees ``columns`` random features. Returns the trees, every node's tree and every entry's value."""
    (n_features, n_rows), wide, bins = data.bins.shape, data.edges.shape[1] + 1, data.bins.ravel()
    flags = np.isfinite(data.edges).sum(axis=1) <= 1
    open_nodes, first, place = int(tree.max()) + 1, 0, tree
    owner = np.arange(open_nodes)
    fitted, alive = np.zeros((len(rows), classes or len(amounts) - 1)), np.arange(len(rows))
    # Where many entries see most features, all are added up, and the larger of two siblings is their parent less the smaller one.
    by_parent = 2 * columns >= n_features and len(rows) * n_features >= BLOCK_CELLS
    by_row = data.bins.T.astype(np.int64) if columns >= n_features and not by_parent else None
    parents: list[np.ndarray] = []
    inner_before = np.zeros(0, np.int64)
    levels = []

    def added(cell: np.ndarray, size: int, amounts: np.ndarray) -> np.ndarray:
        """What entries add to each of ``size`` cells: weight, then sums. Each class has cells of its own."""
        if not classes:
            return np.array([np.bincount(cell, a, size) for a in amounts])
        found = np.bincount(cell, minlength=size * classes).reshape(classes, size).astype(float)
        return np.concatenate([found.sum(axis=0, keepdims=True), found])

    for level in range(depth + 1):
        whole = added(place + amounts * open_nodes if classes else place, open_nodes, amounts)
        total = whole[0]
        value = (whole[1:] / (total + l2)).T
        feature, split = np.full(open_nodes, -1), np.zeros(open_nodes, np.int64)
        able = np.flatnonzero(total >= 2 * least) if level < depth else ()
        if len(able):
            seen = (np.broadcast_to(np.arange(n_features), (len(able), n_features)) if columns >= n_features
                    else np.argpartition(rng.random((len(able), n_features)), columns, axis=1)[:, :columns])
            counted, each = able, np.arange(len(able))
            if by_parent and level:
                pairs, pair = np.unique(able // 2, return_inverse=True)
                sizes = np.bincount(place, minlength=open_nodes)
                counted = 2 * pairs + (sizes[2 * pairs + 1] < sizes[2 * pairs])
                pick = 2 * pair + (able != counted[pair])
            among, nodes = np.full(open_nodes, -1), len(counted)
            among[counted] = np.arange(nodes)
            at = among[place]
            entries = np.flatnonzero(at >= 0)
            at, their_rows, theirs = at[entries], rows[entries], amounts.take(entries, axis=-1)
            start = at + theirs * nodes if classes else at
            gains, splits, sums_below = [], [], []
            if by_parent:
                cell = start * wide
                for column, found in enumerate(data.bins):
                    found = found.take(their_rows)
                    if flags[column]:  # Few rows have most flags.
                        some = np.flatnonzero(found.view(bool))
                        all_ = whole[:, counted]
                        below = np.stack([all_ - added(start[some], nodes, theirs.take(some, axis=-1)), all_], axis=2)
                    else:
                        below = added(cell + found, nodes * wide, theirs).reshape(-1, nodes, wide).cumsum(axis=2)
                    if level:
                        other = parents[column][:, inner_before[pairs]] - below
                        below = np.stack([below, other], axis=2).reshape(len(below), 2 * nodes, -1)[:, pick]
                    sums_below.append(below)
                    gain, best = best_split(below, l2, least)
                    gains.append(gain)
                    splits.append(best)
                parents = sums_below
                gains, splits = (np.array(found).T[each[:, None], seen] for found in (gains, splits))
            else:
                step = max(1, BLOCK_CELLS // len(entries))
                for part in (seen[:, s:s + step] for s in range(0, seen.shape[1], step)):
                    width = part.shape[1]
                    found = by_row[their_rows] if width == n_features else bins.take((part * n_rows)[at] + their_rows[:, None])
                    cell = (((start * width)[:, None] + np.arange(width)) * wide + found).ravel()
                    below = added(cell, nodes * width * wide, theirs if classes else theirs.repeat(width, axis=1))
                    gain, best = best_split(below.reshape(-1, nodes * width, wide).cumsum(axis=2), l2, least)
                    gains.append(gain.reshape(nodes, width))
                    splits.append(best.reshape(nodes, width))
                gains, splits = np.hstack(gains), np.hstack(splits)
            best = gains.argmax(axis=1)
            gain, chosen, best = gains[each, best], seen[each, best], splits[each, best]
            if data.names:
                among[:] = -1
                among[able] = each
                at = among[place]
                entries = np.flatnonzero(at >= 0)
                at = at[entries]
            for column, (names, values) in data.names.items():
                sees = (seen == column).any(axis=1)[at]
                some = entries[sees]
                node, name, found = best_names(at[sees], names[rows[some]], values, amounts[1:].take(some, axis=1).T, amounts[0, some], total[able],
                                               value[able] * (total[able] + l2)[:, None], l2, least)
                better = found > gain[node]
                node = node[better]
                gain[node], chosen[node], best[node] = found[better], column, name[better]
            useful = gain > (value[able] ** 2).sum(axis=1) * (total[able] + l2) + 1e-9
            feature[able] = np.where(useful, chosen, -1)
            split[able] = best
            inner_before = np.flatnonzero(useful)
        inner = feature >= 0
        children = first + open_nodes + 2 * (np.cumsum(inner) - 1)
        threshold = np.zeros(open_nodes)
        named = np.isin(feature, list(data.names))
        threshold[inner & ~named] = data.edges[feature[inner & ~named], split[inner & ~named]]
        for column, (_, values) in data.names.items():
            threshold[feature == column] = values[split[feature == column]]
        levels.append((feature, threshold, np.where(inner, children, 0), value, total, owner))
        stays = ~inner[place]
        fitted[alive[stays]] = value[place[stays]]
        goes = np.flatnonzero(~stays)
        if not len(goes):
            break
        place, rows, alive, amounts = place[goes], rows[goes], alive[goes], amounts.take(goes, axis=-1)
        first += open_nodes
        right = bins.take((feature * n_rows)[place] + rows) > split[place]
        for column, (names, _) in data.names.items():
            here = feature[place] == column
            right[here] = names[rows[here]] == split[place[here]]
        place = children[place] - first + right
        owner = np.repeat(owner[inner], 2)
        open_nodes = len(owner)
    *nodes, owner = (np.concatenate(c) for c in zip(*levels))
    return Trees(np.arange(int(tree.max()) + 1), *nodes, tuple(data.names)), owner, fitted


def softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def boosted(x: np.ndarray, y: np.ndarray, weights: np.ndarray, link: Callable[[np.ndarray], np.ndarray], rounds: int, rate: float,
            depth: int, patience: int, seed: int, nominal: tuple[int, ...] = ()) -> tuple[Trees, np.ndarray]:
    """Boost the log loss of ``link(margins)`` against the class shares ``y``: each round adds one tree
    per class, fitted to the loss's first and second derivatives. Returns the trees and the margins that all
    rows start from. With ``patience``, every fifth row only watches, and rounds after which its loss
    hasn't fallen for that long are undone."""
    rng, n, k = np.random.default_rng(seed), len(x), y.shape[1]
    watch = np.arange(n) % 5 == 4 if patience and n >= 10 else np.zeros(n, bool)
    x_watch, y_watch, x, y, weights = x[watch], y[watch], x[~watch], y[~watch], weights[~watch]
    prior = np.clip(weights @ y / weights.sum(), 1e-6, 1 - 1e-6)
    start = np.log(prior) if link is softmax else np.log(prior / (1 - prior))
    data = Binned.of(x, nominal)
    rows, tree = np.tile(np.arange(len(x)), k), np.repeat(np.arange(k), len(x))
    margins, seen = np.tile(start, (len(x), 1)), np.tile(start, (len(x_watch), 1))
    parts, best, kept = [], np.inf, 0
    for _ in range(rounds):
        p = link(margins)
        slopes = np.stack([(weights[:, None] * p * (1 - p)).T.ravel(), (weights[:, None] * (y - p)).T.ravel()])
        grown, owner, step = grow(data, rows, tree, slopes, depth, x.shape[1], rng, l2=1.0, least=LEAST_CURVATURE)
        margins += rate * step.reshape(k, -1).T
        parts.append(replace(grown, value=rate * grown.value * np.eye(k)[owner]))
        if watch.any():
            seen += parts[-1].apply(x_watch)
            loss = -(y_watch * np.log(np.maximum(link(seen), 1e-15))).sum()
            if loss < best:
                best, kept = loss, len(parts)
            elif len(parts) - kept >= patience:
                break
    return joined(parts[:kept] if watch.any() else parts), start


def forest(x: np.ndarray, y: np.ndarray, trees: int, depth: int, columns: int, least: int, draw: Callable[[np.random.Generator], np.ndarray],
           seed: int, nominal: tuple[int, ...] = ()) -> Trees:
    """``trees`` trees, each grown on the rows that ``draw`` gives it, whose leaves hold the class shares of
    ``least`` rows or more."""
    data, parts, block = Binned.of(x, nominal), [], []
    labelled = not nominal and bool(((y == 1).sum(axis=1) == 1).all() and ((y != 0).sum(axis=1) == 1).all())
    amounts = y.argmax(axis=1) if labelled else np.vstack([np.ones(len(y)), y.T])
    for t in range(trees):
        block.append(draw(np.random.default_rng((seed, t))))
        if t + 1 == trees or sum(map(len, block)) + len(block[-1]) > BLOCK_ROWS:
            rows, tree = np.concatenate(block), np.repeat(np.arange(len(block)), [len(b) for b in block])
            grown, _, _ = grow(data, rows, tree, amounts.take(rows, axis=-1), depth, columns, np.random.default_rng((seed, t, 1)), l2=0.0, least=least,
                               classes=y.shape[1] if labelled else 0)
            parts.append(replace(grown, value=grown.value / trees))
            block = []
    return joined(parts)


def logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, strength: float, penalty: str, steps: int) -> np.ndarray:
    """Coefficients of a multinomial logistic regression, the constants in the last row, by accelerated
    proximal gradient steps. ``strength`` divides the penalty, an ``l1`` or ``l2`` norm without the constants."""
    x = np.column_stack([x, np.ones(len(x))])
    w = weights / weights.sum()
    shrink = 1 / (strength * weights.sum())
    rate = 1 / (0.5 * np.linalg.eigvalsh((x * w[:, None]).T @ x)[-1] + (shrink if penalty == "l2" else 0))
    old = now = np.zeros((x.shape[1], y.shape[1]))
    for t in range(steps):
        ahead = now + t / (t + 3) * (now - old)
        slope = x.T @ (w[:, None] * (softmax(x @ ahead) - y))
        if penalty == "l2":
            slope[:-1] += shrink * ahead[:-1]
        old, now = now, ahead - rate * slope
        if penalty == "l1":
            now[:-1] = np.sign(now[:-1]) * np.maximum(np.abs(now[:-1]) - rate * shrink, 0)
    return now
