"""A small causal self-attention model over symbol sequences, trained and run with numpy."""

from __future__ import annotations

import numpy as np

START, END, OTHER = 0, 1, 2
WINDOW, STEP = 32, 16
WIDTH, HIDDEN = 32, 64
CACHED = 32
"""Windows worked on at a time, so that what is computed for them stays in the processor's cache."""

LIMIT = 60
"""Bound of a symbol's score before the exponential."""
_HIDE = np.triu(np.full((STEP, WINDOW), -1e9, np.float32), WINDOW - STEP + 1)


def window_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, number within it) of the windows that cover sequences of symbols with n + 1 offsets.

    Each window scores the next STEP symbols of its sequence, the end included.
    """
    counts = (np.diff(offsets) + STEP) // STEP
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def windows(symbols: np.ndarray, offsets: np.ndarray, owner: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of the chosen windows.

    A window reads WINDOW symbols and scores what follows each of the last
    STEP; the others were scored before and serve as context. START stands
    before a sequence; a target past the END is -1.
    """
    if not len(symbols):
        symbols = np.array([END])
    first, size = offsets[owner][:, None], np.diff(offsets)[owner][:, None]
    at = number[:, None] * STEP + np.arange(STEP - WINDOW, STEP)
    read = np.where((at > 0) & (at <= size), symbols[np.clip(first + at - 1, 0, len(symbols) - 1)], START)
    at = at[:, -STEP:]
    wanted = np.where(at < size, symbols[np.minimum(first + at, len(symbols) - 1)], np.where(at == size, END, -1))
    return read, wanted


def sums_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each key from 0 to ``size`` - 1."""
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    held = np.take(rows, np.argsort(keys, kind="stable"), axis=0)
    ends = np.cumsum(np.bincount(keys, minlength=size)).tolist()
    for key, (start, end) in enumerate(zip([0, *ends], ends)):
        if end > start:
            np.add.reduce(held[start:end], axis=0, out=out[key])
    return out


def _limited(scores: np.ndarray) -> np.ndarray:
    """The scores, changed in place to be no more than LIMIT, which keeps every exponential within 32 bits."""
    return np.minimum(scores, LIMIT, out=scores) if scores.size and scores.max() > LIMIT else scores


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays with length 1."""
    return (values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], np.float32)).reshape(*values.shape[:-1], 1)


class Attention:
    """One attention head and one hidden layer, each added to what it reads."""

    def __init__(self, symbols: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.p = {
            "symbol": start(symbols, WIDTH),
            "place": start(WINDOW, WIDTH) * np.float32(0.3),
            "query": start(WIDTH, WIDTH),
            "key": start(WIDTH, WIDTH),
            "value": start(WIDTH, WIDTH) * np.float32(0.3),
            "up": start(WIDTH, HIDDEN),
            "down": start(HIDDEN, WIDTH) * np.float32(0.3),
            "out": start(WIDTH, symbols) * np.float32(0.3),
            "bias": np.zeros(symbols, np.float32),
        }

    def vector(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, vector: np.ndarray) -> None:
        """Take over parameters in one row, without a copy if it has 32-bit numbers."""
        at = 0
        for name, value in self.p.items():
            self.p[name] = vector[at : at + value.size].reshape(value.shape).astype(np.float32, copy=False)
            at += value.size

    def mixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The matrices that give keys and values side by side, and a symbol itself beside its query."""
        p = self.p
        return np.hstack([p["key"], p["value"]]), np.hstack([np.eye(WIDTH, dtype=np.float32), p["query"] / np.float32(np.sqrt(WIDTH))])

    def products(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Every symbol's and every place's product with both matrices, which are the same in all windows."""
        return [(self.p["symbol"] @ mix, self.p["place"][-size:] @ mix) for mix, size in zip(self.mixes(), (WINDOW, STEP), strict=True)]

    def forward(self, inputs: np.ndarray, products: list[tuple[np.ndarray, np.ndarray]] | None = None) -> dict[str, np.ndarray]:
        p, s, read = self.p, {}, []
        for (symbol, place), at in zip(products or self.products(), (inputs, inputs[:, -STEP:]), strict=True):
            out = np.take(symbol, at, axis=0)
            out += place
            read += [out[..., :WIDTH], out[..., WIDTH:]]
        s["key"], s["value"], x, s["query"] = read
        weight = s["query"] @ s["key"].transpose(0, 2, 1)
        weight += _HIDE
        np.exp(_limited(weight), out=weight)
        weight /= _row_sums(weight)
        s["weight"] = weight
        s["h"] = weight @ s["value"]
        s["h"] += x
        flat = s["h"].reshape(-1, WIDTH)
        s["r"] = flat @ p["up"]
        s["r"] *= s["r"] > 0
        s["y"] = (flat + s["r"] @ p["down"]).reshape(s["h"].shape)
        return s

    def scores(self, y: np.ndarray) -> np.ndarray:
        """The score of every symbol, of which the probability is the exponential in proportion."""
        out = y @ self.p["out"]
        out += self.p["bias"]
        return _limited(out)

    def log_chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of every target; 0 where the target is -1."""
        out, products = np.zeros(targets.shape), self.products()
        for i in range(0, len(inputs), CACHED):
            goals = targets[i : i + CACHED]
            wanted = goals >= 0
            scores = self.scores(self.forward(inputs[i : i + CACHED], products)["y"][wanted])
            chosen = scores[np.arange(len(scores)), goals[wanted]]
            out[i : i + CACHED][wanted] = chosen - np.log(_row_sums(np.exp(scores, out=scores))[:, 0])
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all targets."""
        p, products, count = self.p, self.products(), np.float32(max((targets >= 0).sum(), 1))
        g = {name: np.zeros_like(value) for name, value in p.items()}
        seen, late = (np.empty((*at.shape, 2 * WIDTH), np.float32) for at in (inputs, targets))  # gradients of what was looked up
        for i in range(0, len(inputs), CACHED):
            rows = slice(i, i + CACHED)
            s, goals = self.forward(inputs[rows], products), targets[rows].ravel()
            y = s["y"].reshape(-1, WIDTH)
            chance = self.scores(y)
            total = _row_sums(np.exp(chance, out=chance))
            chance[np.arange(len(chance)), goals] -= total[:, 0]
            scale = (goals >= 0)[:, None] / (total * count)
            g["out"] += (y * scale).T @ chance
            g["bias"] += scale[:, 0] @ chance
            dy = chance @ p["out"].T
            dy *= scale
            g["down"] += s["r"].T @ dy
            dr = dy @ p["down"].T
            dr *= s["r"] > 0
            g["up"] += s["h"].reshape(-1, WIDTH).T @ dr
            dy += dr @ p["up"].T
            dh = dy.reshape(s["h"].shape)
            dscore = dh @ s["value"].transpose(0, 2, 1)
            dscore *= s["weight"]
            dscore -= s["weight"] * _row_sums(dscore)
            late[rows, :, :WIDTH] = dh
            np.matmul(dscore, s["key"], out=late[rows, :, WIDTH:])
            np.matmul(dscore.transpose(0, 2, 1), s["query"], out=seen[rows, :, :WIDTH])
            np.matmul(s["weight"].transpose(0, 2, 1), dh, out=seen[rows, :, WIDTH:])
        mixed = []
        for d, at, mix in zip((seen, late), (inputs, inputs[:, -STEP:]), self.mixes(), strict=True):
            by_symbol = sums_by(at.ravel(), d.reshape(-1, 2 * WIDTH), len(p["symbol"]))
            by_place = (np.ones(len(d), np.float32) @ d.reshape(len(d), -1)).reshape(d.shape[1:])
            g["symbol"] += by_symbol @ mix.T
            g["place"][-len(by_place) :] += by_place @ mix.T
            mixed += np.hsplit(p["symbol"].T @ by_symbol + p["place"][-len(by_place) :].T @ by_place, 2)
        g["key"], g["value"], _, g["query"] = mixed
        g["query"] = g["query"] / np.float32(np.sqrt(WIDTH))
        return g

    def train(self, symbols: np.ndarray, offsets: np.ndarray, passes: int, rates: tuple[float, float], seed: int = 4, batch: int = 128) -> None:
        """Adam on all windows of the sequences, so many times each, with a step size that falls between the two rates."""
        rng = np.random.default_rng(seed)
        owner, number = window_places(offsets)
        order = np.concatenate([rng.permutation(len(owner)) for _ in range(passes)])
        values = self.vector()
        self.load(values)  # the parameters are parts of this row from here on
        first, second = np.zeros_like(values), np.zeros_like(values)
        for step, at in enumerate(range(0, len(order), batch), 1):
            rows = order[at : at + batch]
            rate = rates[0] + (rates[1] - rates[0]) * at / len(order)
            found = self.gradients(*windows(symbols, offsets, owner[rows], number[rows]))
            g = np.concatenate([found[name].ravel() for name in self.p])
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            values -= rate / (1 - 0.9**step) * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
