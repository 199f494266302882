"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Words enter as the sum of embeddings of their hashed character n-grams and of
the word itself, so unseen inflections of known stems are recognised. The
network classifies windows of words: a window's states are pooled with learned
attention into one logit.
"""

from __future__ import annotations

import numpy as np

from staffline.llm.words import ngram_buckets

NGRAMS = (3, 4, 5)
CHAR_BUCKETS, CHAR_WIDTH = 1 << 14, 12
WORD_BUCKETS, WORD_WIDTH = 1 << 13, 4
HIDDEN = 8


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word number, n-gram bucket)`` pairs, and each whole word's own bucket."""
    owner, bucket = ngram_buckets(words, NGRAMS, CHAR_BUCKETS)
    whole = np.full(len(words), 7, np.uint64)
    np.add.at(whole, owner, (bucket.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return owner, bucket, ((whole >> np.uint64(33)) % np.uint64(WORD_BUCKETS)).astype(np.int64)


def sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by position ``at``."""
    return np.stack([np.bincount(at, rows[:, k], size) for k in range(rows.shape[1])], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


class GatedNetwork:
    """Parameters and passes of the network; row 0 of every word table is padding."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        width = CHAR_WIDTH + WORD_WIDTH

        def start(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "chars": start(CHAR_BUCKETS, CHAR_WIDTH, scale=0.1),
            "words": start(WORD_BUCKETS, WORD_WIDTH, scale=0.1),
            "inputs": start(width, 6 * HIDDEN, scale=width**-0.5),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": start(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
            "backward": start(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
            "attention": start(2 * HIDDEN, scale=0.3),
            "out": start(2 * HIDDEN, scale=0.3),
            "out_bias": np.zeros(1, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def word_inputs(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and what they add to the gates of both directions."""
        owner, bucket, whole = features
        vectors = np.concatenate([sum_rows(owner, self.p["chars"][bucket], len(whole)), self.p["words"][whole]], axis=1)
        return vectors, vectors @ self.p["inputs"] + self.p["bias"]

    @staticmethod
    def padding() -> np.ndarray:
        """Gate inputs of a missing word: the update gate is shut, so the state stays as it is."""
        row = np.zeros((1, 2, 3, HIDDEN), np.float32)
        row[:, :, 1] = 30
        return row.reshape(1, -1)

    def _run(self, x: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
        """States (time x window x HIDDEN) for gate inputs ``x`` (time x window x 3 HIDDEN)."""
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            g = h @ recurrent
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[t, :, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, g, r, z, n))
            h = n + z * (h - n)
            states[t] = h
        return states

    def logits(self, table: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window; ``windows`` (time x window) holds rows of ``table``."""
        x = table[windows]
        tape: tuple[list | None, list | None] = ([], []) if keep is not None else (None, None)
        ahead = self._run(x[:, :, : 3 * HIDDEN], self.p["forward"], tape[0])
        back = self._run(x[::-1, :, 3 * HIDDEN :], self.p["backward"], tape[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        weight = states @ self.p["attention"] - 1e4 * (windows == 0)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(tape=tape, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["out_bias"]

    def _unroll(self, d_states: np.ndarray, tape: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gate inputs and of the recurrent weights."""
        d_x = np.empty((*d_states.shape[:2], 3 * HIDDEN), np.float32)
        d_recurrent = np.zeros_like(recurrent)
        d_h = np.zeros_like(d_states[0])
        for t in range(len(tape) - 1, -1, -1):
            h, g, r, z, n = tape[t]
            d_h = d_h + d_states[t]
            d_n = d_h * (1 - z) * (1 - n * n)
            d_z = d_h * (h - n) * z * (1 - z)
            d_r = d_n * g[:, 2 * HIDDEN :] * r * (1 - r)
            d_x[t] = np.concatenate([d_r, d_z, d_n], axis=1)
            d_g = np.concatenate([d_r, d_z, d_n * r], axis=1)
            d_recurrent += h.T @ d_g
            d_h = d_h * z + d_g @ recurrent.T
        return d_x, d_recurrent

    def learn(self, features: tuple[np.ndarray, np.ndarray, np.ndarray], windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One Adam step on the cross entropy; ``windows`` holds word numbers of ``features`` plus one."""
        p = self.p
        vectors, gates = self.word_inputs(features)
        keep: dict = {}
        logit = self.logits(np.concatenate([self.padding(), gates]), windows, keep)
        d_logit = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        states, weight = keep["states"], keep["weight"]
        d_pooled = d_logit[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        ahead, d_forward = self._unroll(d_states[:, :, :HIDDEN], keep["tape"][0], p["forward"])
        back, d_backward = self._unroll(d_states[::-1, :, HIDDEN:], keep["tape"][1], p["backward"])
        d_x = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
        d_gates = sum_rows(windows.ravel(), d_x, len(gates) + 1)[1:]
        d_vectors = d_gates @ p["inputs"].T
        owner, bucket, whole = features
        self._step(
            {
                "chars": sum_rows(bucket, d_vectors[owner, :CHAR_WIDTH], CHAR_BUCKETS),
                "words": sum_rows(whole, d_vectors[:, CHAR_WIDTH:], WORD_BUCKETS),
                "inputs": vectors.T @ d_gates,
                "bias": d_gates.sum(axis=0),
                "forward": d_forward,
                "backward": d_backward,
                "attention": np.einsum("tb,tbh->h", d_score, states),
                "out": keep["pooled"].T @ d_logit,
                "out_bias": d_logit.sum(keepdims=True),
            },
            rate,
        )

    def _step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, d in gradients.items():
            mean, square = self.moments[name]
            mean += 0.1 * (d - mean)
            square += 0.01 * (d * d - square)
            scale = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.p[name] -= scale * mean / (np.sqrt(square) + 1e-7)
