"""A recurrent network that labels every item of a sequence, reading it in both directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _read(x, w, u, b, keep: bool):
    """States of a long short-term memory for x (time, sequence, feature), and what learning needs if ``keep``."""
    n = u.shape[0]
    z = x @ w + b
    h = c = np.zeros((x.shape[1], n), np.float32)
    states, kept = np.empty((*x.shape[:2], n), np.float32), []
    for t in range(len(x)):
        a = z[t] + h @ u
        gates = _sigmoid(a[:, : 3 * n])
        i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(a[:, 3 * n :])
        before, last = c, h
        c = f * c + i * g
        shown = np.tanh(c)
        h = states[t] = o * shown
        if keep:
            kept.append((i, f, o, g, before, last, shown))
    return states, kept


def _unread(slope, x, w, u, kept):
    """Slopes of the loss by x, w, u and b, given those by the states."""
    n = u.shape[0]
    dz = np.empty((*x.shape[:2], 4 * n), np.float32)
    du, dh, dc = np.zeros_like(u), np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in reversed(range(len(x))):
        i, f, o, g, before, last, shown = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - shown**2)
        d = dz[t]
        d[:, :n], d[:, n : 2 * n] = dc * g * i * (1 - i), dc * before * f * (1 - f)
        d[:, 2 * n : 3 * n], d[:, 3 * n :] = dh * shown * o * (1 - o), dc * i * (1 - g**2)
        du += last.T @ d
        dh, dc = d @ u.T, dc * f
    flat = dz.reshape(-1, 4 * n)
    return dz @ w.T, x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(0)


def batches(sizes: np.ndarray, most: int, cells: int) -> Iterator[np.ndarray]:
    """Sequences of similar length together: at most ``most``, and padded to at most ``cells`` items, or one."""
    order = np.argsort(sizes, kind="stable")
    order = order[np.searchsorted(sizes[order], 1) :]
    while len(order):
        n = 1
        while n < min(most, len(order)) and sizes[order[n]] * (n + 1) <= cells:
            n += 1
        yield order[:n]
        order = order[n:]


class Labeller:
    """Gives each item of a sequence a probability, from its features and from all other items."""

    def __init__(self, features: int, size: int = 32, memory: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.size = size
        self.p = {"e": draw(features, size), "eb": np.zeros(size, np.float32), "o": draw(2 * memory + size, 1), "ob": np.zeros(1, np.float32)}
        for d in "fb":  # forwards, backwards
            self.p |= {d + "w": draw(size, 4 * memory), d + "u": draw(memory, 4 * memory), d + "b": np.zeros(4 * memory, np.float32)}
            self.p[d + "b"][memory : 2 * memory] = 1

    def embed(self, features: np.ndarray) -> np.ndarray:
        """What the network makes of each item by itself."""
        return np.tanh(features @ self.p["e"] + self.p["eb"])

    def _places(self, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items (time, sequence), the same backwards, and which are real; missing ones point to a real one."""
        t = np.arange(sizes.max())[:, None]
        real = t < sizes
        return first + np.where(real, t, 0), first + np.where(real, sizes - 1 - t, 0), real

    def label(self, items: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities of all ``items`` (see ``embed``), where sequence i has ``sizes[i]`` of them from ``first[i]`` on."""
        p, out = self.p, np.zeros(len(items), np.float32)
        n = p["fu"].shape[0]
        for chosen in batches(sizes, 512, 1 << 16):
            ahead, back, real = self._places(first[chosen], sizes[chosen])
            states, _ = _read(items[ahead], p["fw"], p["fu"], p["fb"], False)
            score = (states @ p["o"][:n])[..., 0] + (items[ahead] @ p["o"][2 * n :])[..., 0] + p["ob"]
            out[ahead[real]] = score[real]
            states, _ = _read(items[back], p["bw"], p["bu"], p["bb"], False)
            out[back[real]] += (states @ p["o"][n : 2 * n])[..., 0][real]
        return _sigmoid(out)

    def learn(self, features: np.ndarray, labels: np.ndarray, first: np.ndarray, sizes: np.ndarray, rounds: int, seed: int = 0) -> None:
        """Fits the network to labelled sequences by Adam's method, all of them ``rounds`` times.

        The weights are then the mean of those after every step of the last half, which err less than any of them.
        """
        rng, p, step = np.random.default_rng(seed), self.p, 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        groups = list(batches(sizes, 24, 1 << 14))
        n = p["fu"].shape[0]
        mean, counted = {k: np.zeros(v.shape) for k, v in p.items()}, 0
        for turn in range(rounds):
            for g in rng.permutation(len(groups)):
                ahead, back, real = self._places(first[groups[g]], sizes[groups[g]])
                used = np.unique(ahead[real])
                x = self.embed(features[used])
                ahead, back = np.searchsorted(used, ahead), np.searchsorted(used, back)
                hf, kf = _read(x[ahead], p["fw"], p["fu"], p["fb"], True)
                hb, kb = _read(x[back], p["bw"], p["bu"], p["bb"], True)
                both = np.zeros((len(x), 2 * n + self.size), np.float32)
                both[ahead[real], :n], both[back[real], n : 2 * n], both[:, 2 * n :] = hf[real], hb[real], x
                miss = (_sigmoid(both @ p["o"] + p["ob"])[:, 0] - labels[used])[:, None] / len(x)
                slope = miss @ p["o"].T
                grad = {"o": both.T @ miss, "ob": miss.sum(0)}
                dx = slope[:, 2 * n :].copy()
                for d, places, kept, part in (("f", ahead, kf, slope[:, :n]), ("b", back, kb, slope[:, n : 2 * n])):
                    di, grad[d + "w"], grad[d + "u"], grad[d + "b"] = _unread(part[places] * real[..., None], x[places], p[d + "w"], p[d + "u"], kept)
                    np.add.at(dx, places[real], di[real])
                dx *= 1 - x**2
                grad |= {"e": features[used].T @ dx, "eb": dx.sum(0)}
                step += 1
                rate = 0.01 * (1 - 0.8 * turn / rounds)
                for k, v in grad.items():
                    m, s = moments[k]
                    m += 0.1 * (v - m)
                    s += 0.01 * (v**2 - s)
                    p[k] -= rate * ((m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6) + 0.02 * p[k])
                if 2 * turn + 1 >= rounds:
                    counted += 1
                    for k, v in p.items():
                        mean[k] += (v - mean[k]) / counted
        if counted:
            self.p = {k: v.astype(np.float32) for k, v in mean.items()}
