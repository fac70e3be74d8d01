"""Batched Viterbi decoding with a constant penalty for label transitions."""

import numpy as np


def viterbi_decode(scores: np.ndarray, lengths: np.ndarray, penalty: int) -> np.ndarray:
    """Find the highest-scoring label path for each sequence, subtracting `penalty` for each label change.

    `scores` has one row per label and one column per item, with the sequences concatenated. The result has one row
    (sequence, start item, exclusive end item, label) per run of the same label, in order. Ties prefer keeping the
    current label, then the lower label.
    """
    sequence_starts = np.cumsum(lengths) - lengths
    path_scores = _forward_pass(scores, lengths, sequence_starts, penalty)
    # Prune paths that trail the best by more than the penalty: switching from the best path after that item scores higher.
    pruned = [row.tobytes() for row in path_scores < path_scores.max(axis=0) - penalty]
    runs = []
    for sequence in reversed(range(len(lengths))):
        sequence_start = sequence_starts[sequence]
        end = sequence_starts[sequence] + lengths[sequence]
        while end > sequence_start:
            label = path_scores[:, end - 1].argmax()
            start = max(sequence_start, pruned[label].rfind(1, sequence_start, end) + 1)
            runs.append((sequence, start, end, label))
            end = start
    return np.array(runs[::-1], np.intp).reshape(-1, 4)


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score for each label at each item, relative to the best score at the previous item.

    Items are arranged in time-major order, longest sequences first, so each time step is one contiguous slice.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = np.cumsum(batch_sizes) - batch_sizes
    steps = np.arange(scores.shape[1]) - np.repeat(sequence_starts, lengths)
    packed_indices = step_starts[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    item_indices = np.empty_like(packed_indices)
    item_indices[packed_indices] = np.arange(len(packed_indices))
    path_scores = scores.take(item_indices, axis=1)
    for previous_start, start, batch_size in zip(
        step_starts.tolist(), step_starts[1:].tolist(), batch_sizes[1:].tolist()
    ):
        previous = path_scores[:, previous_start : previous_start + batch_size]
        path_scores[:, start : start + batch_size] += np.maximum(
            previous - previous.max(axis=0), -penalty
        )
    return path_scores.take(packed_indices, axis=1)
