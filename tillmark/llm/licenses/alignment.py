"""Banded Smith-Waterman local alignment of two word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: np.ndarray, words: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, np.ndarray]:
    """Return the best alignment score and its matches as rows of (template index, word index).

    Only pairs whose index difference is between `min_offset` and `max_offset` are considered, so
    the cost is independent of the length of `words`.
    """
    band_width = max_offset - min_offset + 1
    word_indices = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    is_match = (word_indices >= 0) & (word_indices < len(words))
    is_match &= words.take(word_indices, mode="clip") == template[:, None]
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # Rows are template positions and columns are diagonals, zero-padded on both sides.
    scores = np.zeros((len(template) + 1, band_width + 2), int)
    gap_penalties = GAP * np.arange(band_width)
    for row, row_match_scores in enumerate(match_scores):
        candidate_scores = np.maximum(
            np.maximum(scores[row, 1:-1] + row_match_scores, scores[row, 2:] + GAP), 0
        )
        scores[row + 1, 1:-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    best_score, matches = int(scores[row, column]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column - 1]:
            row -= 1
            if is_match[row, column - 1]:
                matches.append((row, word_indices[row, column - 1]))
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, np.array(matches[::-1], int).reshape(-1, 2)
