"""A bidirectional LSTM over a page's blocks that tells main text from the rest, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 16


class Weights(NamedTuple):
    """Gate weights of both directions (input, state and bias rows), and the output layer."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def initial(inputs: int, seed: int = 1) -> Weights:
    random = np.random.default_rng(seed)
    gates = lambda: random.normal(0, 1 / np.sqrt(inputs / 4), (inputs + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
    return Weights(gates(), gates(), random.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32))


def _run(x: np.ndarray, mask: np.ndarray, gates: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction, time first; padding steps leave the state as it was."""
    time, batch, inputs = x.shape
    h, c = np.zeros((batch, HIDDEN), np.float32), np.zeros((batch, HIDDEN), np.float32)
    seen = x @ gates[:inputs] + gates[-1]
    states, trace = np.zeros((time, batch, HIDDEN), np.float32), []
    for t in range(time):
        z = seen[t] + h @ gates[inputs:-1]
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep:
            trace.append((h, c, i, f, o, g, squashed))
        c = np.where(m, new, c)
        h = np.where(m, o * squashed, h)
        states[t] = h
    return states, trace


def _back(x: np.ndarray, mask: np.ndarray, gates: np.ndarray, trace: list, slope: np.ndarray) -> np.ndarray:
    """Gradient of the gate weights from the gradient of the states."""
    inputs = x.shape[2]
    out = np.zeros_like(gates)
    dh, dc = np.zeros(slope.shape[1:], np.float32), np.zeros(slope.shape[1:], np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, squashed = trace[t]
        m = mask[t][:, None]
        dh = dh + slope[t]
        into = np.where(m, dh, 0)
        cell = np.where(m, dc, 0) + into * o * (1 - squashed**2)
        dz = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), into * squashed * o * (1 - o), cell * i * (1 - g**2)], 1)
        out[:inputs] += x[t].T @ dz
        out[inputs:-1] += h.T @ dz
        out[-1] += dz.sum(0)
        dh = np.where(m, dz @ gates[inputs:-1].T, dh)
        dc = np.where(m, cell * f, dc)
    return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of blocks as one array, time first, and a mask of the blocks that exist."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def predict(weights: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Probability of main text for each block, time first."""
    ahead, _ = _run(x, mask, weights.forward, False)
    behind, _ = _run(x[::-1], mask[::-1], weights.backward, False)
    return _sigmoid(np.concatenate([ahead, behind[::-1]], 2) @ weights.out[:-1] + weights.out[-1])


def train(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, batch: int = 32, rate: float = 0.02, seed: int = 2) -> Weights:
    """Fits the weights to labels 1 (main), 0 (other) and -1 (unknown), by Adam."""
    weights = initial(pages[0].shape[1])
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    random = np.random.default_rng(seed)
    for step in range(1, steps + 1):
        picked = random.integers(0, len(pages), batch)
        x, mask = padded([pages[k] for k in picked])
        truth = np.full(mask.shape, -1.0, np.float32)
        for column, k in enumerate(picked):
            truth[: len(labels[k]), column] = labels[k]
        ahead, trace_a = _run(x, mask, weights.forward, True)
        behind, trace_b = _run(x[::-1], mask[::-1], weights.backward, True)
        both = np.concatenate([ahead, behind[::-1]], 2)
        error = np.where(truth >= 0, _sigmoid(both @ weights.out[:-1] + weights.out[-1]) - truth, 0) / max(1, (truth >= 0).sum())
        into = error[..., None] * weights.out[:-1]
        slopes = [
            _back(x, mask, weights.forward, trace_a, into[..., :HIDDEN]),
            _back(x[::-1], mask[::-1], weights.backward, trace_b, into[::-1, :, HIDDEN:]),
            np.append(np.einsum("tb,tbh->h", error, both), error.sum()).astype(np.float32),
        ]
        for w, a, b, slope in zip(weights, first, second, slopes, strict=True):
            a += 0.1 * (slope - a)
            b += 0.01 * (slope**2 - b)
            w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)
    return weights
