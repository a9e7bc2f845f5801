"""Hypergeometric draws against their exact probabilities, and for numbers beyond any library's."""

from math import comb

import numpy as np
import pytest

from tillroll.llm.sharding import communication_matrix, hypergeometric


@pytest.mark.parametrize("good, bad, draws", [(5, 3, 4), (40, 60, 30), (200, 1000, 150), (1, 1, 1), (3, 0, 2), (7, 900, 400)])
def test_draws_follow_the_exact_law(good, bad, draws):
    random, n = np.random.default_rng(good), 20_000
    found = np.bincount([hypergeometric(random, good, bad, draws) for _ in range(n)], minlength=good + 1)
    want = np.array([comb(good, x) * comb(bad, draws - x) / comb(good + bad, draws) if 0 <= draws - x <= bad else 0 for x in range(good + 1)]) * n
    assert found[want == 0].sum() == 0
    some = want > 5
    distance = ((found - want)[some] ** 2 / want[some]).sum()
    assert distance < some.sum() + 5 * np.sqrt(2 * some.sum()) + 5


def test_draws_from_a_trillion_items():
    random, good, total, draws = np.random.default_rng(1), 10**11, 10**12, 10**8
    found = np.array([hypergeometric(random, good, total - good, draws) for _ in range(4000)], float)
    deviation = np.sqrt(draws * 0.1 * 0.9 * (1 - draws / total))
    assert abs(found.mean() - draws / 10) < 5 * deviation / np.sqrt(4000) and 0.95 < found.std() / deviation < 1.05


def test_shards_stay_even_for_any_number_of_rows():
    sizes = np.full(300, 10**10) + np.arange(300)
    matrix = communication_matrix(sizes, 7, 3)
    assert (matrix.sum(axis=1) == sizes).all() and np.ptp(matrix.sum(axis=0)) <= 1
