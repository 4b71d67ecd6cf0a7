"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the label for each row of `scores` on the highest-scoring path through its sequence.

    Sequence i spans rows `offsets[i]:offsets[i + 1]`. A path's score is the sum of its label scores minus `penalty`
    for each label change. Sequences are ordered by descending length and decoded together, so each time step is
    one vectorised operation on a contiguous slice.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    row_steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = np.concatenate([[0], np.cumsum(np.bincount(row_steps))])
    packed_indices = step_offsets[row_steps] + np.repeat(length_ranks, lengths)
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Score of the best path ending in each label, relative to the best path at that step.
    relative_scores = np.empty(scores.shape[::-1], scores.dtype)
    relative_scores[:, packed_indices] = scores.T
    previous = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, end in step_ranges:
        current = relative_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    labels = np.empty(len(scores), np.int64)
    best_labels = relative_scores.argmax(axis=0)
    keep_label = relative_scores >= -penalty
    positions = np.arange(len(scores))
    next_labels = labels[:0]
    for start, end in reversed(step_ranges):
        current = labels[start:end]
        current[:] = best_labels[start:end]
        n_continuing = len(next_labels)
        np.copyto(
            current[:n_continuing],
            next_labels,
            where=keep_label[next_labels, positions[start : start + n_continuing]],
        )
        next_labels = current
    return labels[packed_indices]
