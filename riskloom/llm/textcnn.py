"""A small convolutional text classifier, trained and applied with numpy.

Every position has one or more feature ids whose embeddings are summed. Filters of
several widths run over the positions, each filter keeps its maximum per text, and a
softmax layer reads the maxima. Texts are ragged: one long array of positions plus the
place where each text begins, so no text is cut or padded.
"""

from __future__ import annotations

import numpy as np

#: Positions whose filter answers are held at once, few enough to stay in a processor's cache.
POSITIONS_AT_ONCE = 16_384


class TextConvNet:
    """``features``: number of feature ids; ``groups``: ids per position; ``widths``: filter widths."""

    def __init__(self, features: int, groups: int, classes: int, widths=(1, 2, 3), filters=8, size=4, seed=0):
        rng = np.random.default_rng(seed)
        self.groups, self.widths, self.filters = groups, tuple(widths), filters
        self.p = {"embed": (rng.normal(size=(features, size)) * 0.1).astype(np.float32)}
        for w in self.widths:
            scale = 1 / np.sqrt(w * size)
            self.p[f"filter{w}"] = (rng.normal(size=(w, size, filters)) * scale).astype(np.float32)
            self.p[f"bias{w}"] = np.zeros(filters, np.float32)
        self.p["out"] = (rng.normal(size=(len(self.widths) * filters, classes)) * 0.1).astype(np.float32)
        self.p["out_bias"] = np.zeros(classes, np.float32)

    def _embed(self, ids: np.ndarray) -> np.ndarray:
        """Sum of the embeddings at each position, followed by blank positions for the widest filter."""
        rows = np.zeros((len(ids) + max(self.widths) - 1, self.p["embed"].shape[1]), np.float32)
        for g in range(self.groups):
            rows[: len(ids)] += np.take(self.p["embed"], ids[:, g], axis=0)
        return rows

    def _maps(self, rows: np.ndarray, n: int, at: np.ndarray, w: int) -> np.ndarray:
        """Filter answers at every position; filters that would leave the text see blanks instead."""
        answer = np.tile(self.p[f"bias{w}"], (n, 1))
        left = np.repeat(at[1:], np.diff(at)) - np.arange(n) if w > 1 else None
        for k in range(w):
            part = rows[k : k + n] @ self.p[f"filter{w}"][k]
            if k:
                part[left <= k] = 0
            answer += part
        return answer

    def _looked_up_tops(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Maximum of every filter in each text, if a position has one id.

        The filters answer every id once; the positions only look that up.
        """
        blank, none = len(self.p["embed"]), np.zeros((1, self.filters), np.float32)
        answers = {
            w: [np.concatenate([self.p["embed"] @ part, none]) for part in self.p[f"filter{w}"]] for w in self.widths
        }
        tops, first = np.empty((len(at) - 1, len(self.widths) * self.filters), np.float32), 0
        while first < len(tops):
            end = max(first + 1, int(np.searchsorted(at, at[first] + POSITIONS_AT_ONCE, "right")) - 1)
            piece, begin = ids[at[first] : at[end]].astype(np.intp), at[first : end + 1] - at[first]
            for i, w in enumerate(self.widths):
                found = np.tile(self.p[f"bias{w}"], (len(piece), 1))
                for k, answer in enumerate(answers[w]):
                    seen = np.append(piece[k:], np.full(min(k, len(piece)), blank))
                    # A filter that would leave the text sees blanks instead.
                    for left in range(1, k + 1):
                        seen[np.maximum(begin[1:] - left, begin[:-1])] = blank
                    found += np.take(answer, seen, axis=0)
                tops[first:end, i * self.filters : (i + 1) * self.filters] = np.maximum.reduceat(found, begin[:-1], axis=0)
            first = end
        return tops

    def scores(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Logits, texts x classes. ``at`` holds the first position of each text and the end; no text is empty."""
        if self.groups == 1:
            tops = self._looked_up_tops(ids[:, 0], at)
        else:
            rows = self._embed(ids)
            maps = [self._maps(rows, len(ids), at, w) for w in self.widths]
            tops = np.concatenate([np.maximum.reduceat(m, at[:-1], axis=0) for m in maps], axis=1)
        return np.maximum(tops, 0) @ self.p["out"] + self.p["out_bias"]

    def _gradients(self, ids, at, labels, weights) -> dict:
        n, size = len(ids), np.diff(at)
        rows = self._embed(ids)
        picks, tops = [], []
        for w in self.widths:
            answer = self._maps(rows, n, at, w)
            top = np.maximum.reduceat(answer, at[:-1], axis=0)
            where, filter_ = np.nonzero(answer == np.repeat(top, size, axis=0))
            text = np.searchsorted(at, where, "right") - 1
            _, first = np.unique(text * self.filters + filter_, return_index=True)
            picks.append(where[first].reshape(len(size), self.filters))
            tops.append(top)
        hidden = np.maximum(np.concatenate(tops, axis=1), 0)
        logits = hidden @ self.p["out"] + self.p["out_bias"]
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(labels)), labels] -= 1
        chance *= (weights / weights.sum())[:, None]
        slopes = {"out": hidden.T @ chance, "out_bias": chance.sum(axis=0)}
        back = (chance @ self.p["out"].T) * (hidden > 0)
        embed_ids, embed_slopes = [], []
        for i, w in enumerate(self.widths):
            own = back[:, i * self.filters : (i + 1) * self.filters]
            slopes[f"bias{w}"] = own.sum(axis=0)
            weights_w = slopes[f"filter{w}"] = np.zeros_like(self.p[f"filter{w}"])
            for k in range(w):
                place = picks[i] + k
                live = own * (place < at[1:, None])
                weights_w[k] = np.einsum("tfs,tf->sf", rows[np.minimum(place, n)], live)
                slope = live[:, :, None] * self.p[f"filter{w}"][k].T[None]
                for g in range(self.groups):
                    embed_ids.append(ids[np.minimum(place, n - 1), g].ravel())
                    embed_slopes.append(slope.reshape(-1, slope.shape[2]))
        slopes["embed"] = (np.concatenate(embed_ids), np.concatenate(embed_slopes))
        return slopes

    def fit(self, ids, at, labels, weights=None, epochs=6, batch=64, rate=0.01, seed=0) -> None:
        """Adam over shuffled batches of whole texts."""
        rng = np.random.default_rng(seed)
        weights = np.ones(len(labels)) if weights is None else weights
        adam = Adam(self, rate)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                adam.step(*texts_of(ids, at, chosen), labels[chosen], weights[chosen])


class Adam:
    """Improves a network batch by batch, remembering the running means of its slopes."""

    def __init__(self, net: TextConvNet, rate: float = 0.01):
        self.net, self.rate, self.steps = net, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}

    def step(self, ids: np.ndarray, at: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        slopes = self.net._gradients(ids, at, labels, weights)
        self.steps += 1
        for name, slope in slopes.items():
            here = slice(None)
            if name == "embed":
                here, inverse = np.unique(slope[0], return_inverse=True)
                slope = np.stack([np.bincount(inverse, s, len(here)) for s in slope[1].T], axis=1)
            mean, square = self.moments[name]
            mean[here] = 0.9 * mean[here] + 0.1 * slope
            square[here] = 0.99 * square[here] + 0.01 * slope**2
            pace = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.net.p[name][here] -= pace * mean[here] / (np.sqrt(square[here]) + 1e-7)


def texts_of(ids: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the chosen texts and where each text begins."""
    size = at[chosen + 1] - at[chosen]
    ends = np.concatenate([[0], np.cumsum(size)])
    return np.take(ids, np.arange(ends[-1]) - np.repeat(ends[:-1] - at[chosen], size), axis=0), ends


def softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)
