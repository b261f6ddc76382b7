import math

import numpy as np
import pytest

from tallynet.llm.lexicon import choose_lexicons
from tests.support import frame


def brute_force_greedy_lexicon(term_counts, labels, mask):
    """Build the lexicon greedily, rescoring every remaining term at each step."""
    base_rate, remaining_coverage, selected = (
        (labels[mask].sum() + 1) / (mask.sum() + 2),
        3 * labels * mask,
        [],
    )

    def log_likelihood_ratio(term):
        toxic_hits = np.minimum(term_counts[term], remaining_coverage).sum()
        clean_hits = term_counts[term][mask & (labels == 0)].sum()
        term_rate = (toxic_hits + base_rate) / (toxic_hits + clean_hits + 1)
        return (
            toxic_hits * math.log(term_rate / base_rate)
            + clean_hits * math.log((1 - term_rate) / (1 - base_rate))
            if term_rate > max(base_rate, 0.5)
            else 0
        )

    candidates = sorted(
        term_counts, key=lambda term: (-term_counts[term] @ labels, -len(term), term)
    )
    while (
        log_likelihood_ratio(best_term := max(candidates, key=log_likelihood_ratio))
        >= 14
    ):
        candidates.remove(best_term)
        selected.append(best_term)
        remaining_coverage = np.maximum(remaining_coverage - term_counts[best_term], 0)
    return selected


@pytest.mark.parametrize("terms_per_fetch", [1, 7, 500])
def test_lexicons_are_independent_of_fetch_size(spark, terms_per_fetch):
    rng = np.random.default_rng(0)
    example_ids = np.arange(400)
    labels = (example_ids % 5 == 0).astype(int)
    patterns = rng.integers(1, 4, (30, 400)) * (
        rng.random((30, 400)) < np.where(labels, 0.2, 0.004)
    )
    term_counts = {f"t{i}": patterns[i % 30] for i in range(70)}
    rows = [
        (term, int(counts @ labels), np.repeat(example_ids, counts).tolist())
        for term, counts in term_counts.items()
    ]
    candidates_df = frame(spark, rows, "term STRING, toxic LONG, hits ARRAY<INT>")
    subset_masks = [example_ids % 4 != 0, example_ids >= 0]
    expected = [
        brute_force_greedy_lexicon(term_counts, labels, mask) for mask in subset_masks
    ]
    assert [
        lexicon.to_pylist()
        for lexicon in choose_lexicons(
            candidates_df, labels, subset_masks, terms_per_fetch
        )
    ] == expected
    assert min(map(len, expected)) > 3
