"""A small text classifier in numpy: words in, one logit per window of words.

A word enters as an embedding of the word and one of its character n-grams.  A
recurrent network with gated units reads the window in both directions; attention
weighs its states into one vector, from which the logit is taken.
"""

from __future__ import annotations

import numpy as np

WORDS, GRAMS = 1 << 15, 1 << 16  # rows of the two embedding tables; features share rows by hash
WORD_SIZE, GRAM_SIZE, STATE, ATTENTION = 8, 12, 12, 12
GRAM_BYTES = (3, 5, 7)
WINDOW, STRIDE = 48, 32

_M = np.uint64(0x9E3779B97F4A7C15)


def new_parameters(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def normal(*shape, scale=None):
        return (random.standard_normal(shape) * (scale or shape[0] ** -0.5)).astype(np.float32)

    p = {"words": normal(WORDS, WORD_SIZE, scale=0.1), "grams": normal(GRAMS, GRAM_SIZE, scale=0.3)}
    for way in "fb":
        p |= {"x" + way: normal(WORD_SIZE + GRAM_SIZE, 3 * STATE), "u" + way: normal(STATE, 3 * STATE),
              "c" + way: np.zeros(3 * STATE, np.float32)}
    return p | {"a": normal(2 * STATE, ATTENTION), "v": normal(ATTENTION), "o": normal(2 * STATE), "o0": np.zeros(1, np.float32)}


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row in ``words`` of each word, rows in ``grams`` of all its n-grams, and the
    first of these for each word."""
    data = "".join(f"<{w}>\n" for w in words).encode()
    sizes = np.array([len(w.encode()) + 3 for w in words])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    n = len(data)
    until_end = np.repeat(ends, sizes) - np.arange(n)
    rows, owners = [], []
    for size in GRAM_BYTES:
        h = np.full(n, size, np.uint64)
        for k in range(size):
            h = (h ^ raw[k:k + n]) * _M
            h ^= h >> np.uint64(31)
        inside = np.flatnonzero(until_end >= size)
        rows.append((h[inside] % np.uint64(GRAMS)).astype(np.int64))
        owners.append(inside)
    at = np.concatenate(owners)
    order = np.argsort(at, kind="stable")
    grams = np.concatenate(rows)[order]
    first = np.searchsorted(at[order], starts)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=1)), _M))
    place = np.arange(n) - np.repeat(starts, sizes)
    whole = np.add.reduceat((raw[:n] + np.uint64(7)) * powers[place], starts)
    return ((whole ^ (whole >> np.uint64(29))) * _M >> np.uint64(49)).astype(np.int64), grams, first


def embed(p: dict[str, np.ndarray], f) -> np.ndarray:
    """Input vectors of words given their features."""
    word, grams, first = f
    counts = np.diff(np.append(first, len(grams)))[:, None].astype(np.float32)
    return np.hstack((p["words"][word], np.add.reduceat(p["grams"][grams], first) / counts))


def _gate(x: np.ndarray) -> np.ndarray:
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _read(inputs: np.ndarray, u: np.ndarray, keep: bool):
    """States of a direction for inputs (time, window, 3 * STATE)."""
    h = np.zeros((inputs.shape[1], STATE), np.float32)
    states, kept = np.empty((len(inputs), *h.shape), np.float32), []
    for t, x in enumerate(inputs):
        r = h @ u
        gates = _gate(x[:, :2 * STATE] + r[:, :2 * STATE])
        z, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + reset * r[:, 2 * STATE:])
        if keep:
            kept.append((h, gates, new, r[:, 2 * STATE:]))
        h = new + z * (h - new)
        states[t] = h
    return states, kept


def _pool(p, states):
    scores = np.tanh(states @ p["a"])
    weights = np.exp(scores @ p["v"])
    weights /= weights.sum(axis=0)
    return scores, weights, np.einsum("tb,tbh->bh", weights, states)


def logits(p: dict[str, np.ndarray], gates: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """A logit per window (rows of word numbers) given each word's gate inputs."""
    forward, _ = _read(gates["f"][windows.T], p["uf"], False)
    backward, _ = _read(gates["b"][windows.T[::-1]], p["ub"], False)
    return _pool(p, np.concatenate((forward, backward[::-1]), axis=2))[2] @ p["o"] + p["o0"]


def gate_inputs(p: dict[str, np.ndarray], vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {way: vectors @ p["x" + way] + p["c" + way] for way in "fb"}


def _unread(grad: np.ndarray, kept, u: np.ndarray):
    """Gradients of a direction's inputs and of ``u`` from those of its states."""
    inputs, du, dh = np.empty((*grad.shape[:2], 3 * STATE), np.float32), np.zeros_like(u), 0
    for t in range(len(grad) - 1, -1, -1):
        h, gates, new, rn = kept[t]
        z, reset = gates[:, :STATE], gates[:, STATE:]
        d = grad[t] + dh
        dn = d * (1 - z) * (1 - new * new)
        g = np.concatenate((d * (h - new), dn * rn), axis=1) * (0.25 * ((gates > 0) & (gates < 1)))
        dr = np.concatenate((g, dn * reset), axis=1)
        inputs[t] = np.concatenate((g, dn), axis=1)
        du += h.T @ dr
        dh = d * z + dr @ u.T
    return inputs, du


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``values`` for each of ``n`` rows."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1).astype(np.float32)


def gradients(p: dict[str, np.ndarray], words: np.ndarray, f, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss of windows (rows of numbers into the words of ``f``) and its gradients."""
    x = embed(p, f)
    gates = gate_inputs(p, x)
    t, n = words.T, len(words)
    forward, kept_f = _read(gates["f"][t], p["uf"], True)
    backward, kept_b = _read(gates["b"][t[::-1]], p["ub"], True)
    states = np.concatenate((forward, backward[::-1]), axis=2)
    scores, weights, pooled = _pool(p, states)
    logit = pooled @ p["o"] + p["o0"]
    chance = 1 / (1 + np.exp(-logit))
    loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
    d = ((chance - labels) / n).astype(np.float32)
    g = {"o": pooled.T @ d, "o0": np.array([d.sum()], np.float32)}
    dp = d[:, None] * p["o"]
    dw = np.einsum("bh,tbh->tb", dp, states)
    ds = weights * (dw - (weights * dw).sum(axis=0))
    dscores = ds[:, :, None] * p["v"] * (1 - scores * scores)
    g |= {"v": np.einsum("tb,tbk->k", ds, scores), "a": np.einsum("tbh,tbk->hk", states, dscores, optimize=True)}
    dstates = weights[:, :, None] * dp + dscores @ p["a"].T
    df, g["uf"] = _unread(dstates[:, :, :STATE], kept_f, p["uf"])
    db, g["ub"] = _unread(dstates[::-1, :, STATE:], kept_b, p["ub"])
    dx = np.zeros_like(x)
    for way, grad, order in (("f", df, t), ("b", db, t[::-1])):
        flat, numbers = grad.reshape(-1, 3 * STATE), order.reshape(-1)
        by_word = _sums(numbers, flat, len(x))
        g |= {"x" + way: x.T @ by_word, "c" + way: flat.sum(axis=0)}
        dx += by_word @ p["x" + way].T
    word, grams, first = f
    counts = np.diff(np.append(first, len(grams)))
    g["words"] = _sums(word, dx[:, :WORD_SIZE], WORDS)
    g["grams"] = _sums(grams, np.repeat(dx[:, WORD_SIZE:] / counts[:, None], counts, axis=0), GRAMS)
    return loss, g


def train(windows: list[list[str]], labels: np.ndarray, steps: int = 450, batch: int = 256, rate: float = 0.01,
          unknown: float = 0.5, decay: float = 1e-4, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network to windows of ``WINDOW`` words by stochastic gradients (Adam).

    In each step a share ``unknown`` of the words counts as never seen before, so
    that the network also learns from their characters.
    """
    p, random = new_parameters(seed), np.random.default_rng(seed)
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    order = np.concatenate([random.permutation(len(windows)) for _ in range(-(-steps * batch // len(windows)))])
    for step in range(1, steps + 1):
        part = order[(step - 1) * batch:step * batch]
        numbers: dict[str, int] = {}
        rows = np.array([[numbers.setdefault(w, len(numbers)) for w in windows[i]] for i in part])
        word, grams, starts = features(list(numbers))
        word[random.random(len(word)) < unknown] = 0
        _, grad = gradients(p, rows, (word, grams, starts), labels[part])
        now = rate * (1 - step / (steps + 1))
        for k, g in grad.items():
            if k in ("words", "grams"):
                g += decay * p[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] -= now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return p
