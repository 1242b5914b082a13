from itertools import product

import numpy as np

from price_trends.llm.line_quality import marginals


def brute_force(scores, transitions):
    """Marginals by adding up every labelling of one document."""
    n = len(scores)
    total, each = 0.0, np.zeros((n, 2))
    for labels in product((0, 1), repeat=n):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(labels))
                        + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        for t, k in enumerate(labels):
            each[t, k] += weight
    return each / total


def test_marginals_equal_the_sum_over_all_labellings():
    chance = np.random.default_rng(3)
    lengths = [1, 7, 2, 1, 5, 9]
    scores, transitions = chance.normal(0, 2, (sum(lengths), 2)), chance.normal(0, 1, (2, 2))
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    first = np.zeros(sum(lengths), bool)
    first[starts] = True
    found, pairs = marginals(scores, transitions, first)
    expected = np.concatenate([brute_force(scores[s:s + n], transitions) for s, n in zip(starts, lengths)])
    assert np.allclose(found, expected)
    assert np.isclose(pairs.sum(), sum(n - 1 for n in lengths))
