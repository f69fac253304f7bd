"""Forward-backward over the words of many texts at once, for linear-chain
conditional random fields."""

from __future__ import annotations

import numpy as np

#: Words whose chain is followed together; longer texts are joined from such blocks.
BLOCK = 64


def follow(scores: np.ndarray, first: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors of every word, each scaled to sum to 1.

    ``first`` says where each text begins.  Texts are cut into blocks; what a
    whole block does to a vector is one matrix, which carries the state from
    block to block, and all blocks are then followed at once.
    """
    k, counts = scores.shape[1], np.diff(first)
    blocks = -(-counts // BLOCK)
    begins = np.repeat(first[:-1], blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    ends = np.minimum(begins + BLOCK, np.repeat(first[1:], blocks))
    steps = [np.flatnonzero(begins + t < ends) for t in range(BLOCK)]
    whole = np.repeat(np.eye(k)[None], len(begins), 0)
    for t, live in enumerate(steps):
        new = (whole[live] @ switch) * scores[begins[live] + t][:, None]
        whole[live] = new / new.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.full((len(begins), k), 1 / k), np.full((len(begins), k), 1 / k)
    at = np.cumsum(blocks) - blocks
    for j in range(1, int(blocks.max(initial=0))):
        now = at[blocks > j] + j
        enter[now] = scaled((enter[now - 1][:, None] @ whole[now - 1])[:, 0])
        now = (at + blocks)[blocks > j] - 1 - j
        leave[now] = scaled((whole[now + 1] @ leave[now + 1][:, :, None])[:, :, 0])
    before, after = np.empty_like(scores), np.empty_like(scores)
    for t, live in enumerate(steps):
        word = begins[live] + t
        enter[live] = before[word] = scaled((enter[live] @ switch) * scores[word])
    for t, live in reversed(list(enumerate(steps))):
        word = begins[live] + t
        after[word] = leave[live]
        leave[live] = scaled((leave[live] * scores[word]) @ switch.T)
    return before, after


def scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)
