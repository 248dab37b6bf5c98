"""Sketches never show a larger difference than two sets have."""

import numpy as np
import pytest

from churnhouse.llm.hashing import mixed
from churnhouse.llm.similar_texts import least_difference, odd_sketch


@pytest.mark.parametrize("size, shared", [(2, 1), (9, 8), (500, 0), (500, 450), (500, 500), (5_000, 4_700)])
@pytest.mark.parametrize("more", [0, 1, 40, 700])
def test_sketches_bound_the_difference(size, shared, more):
    members = mixed(np.arange(1, 2 * size + more + 1, dtype=np.uint64))
    x, y = members[:size], members[size - shared : 2 * size - shared + more]
    bound = least_difference(odd_sketch(x), odd_sketch(y))
    assert bound == least_difference(odd_sketch(y), odd_sketch(x))
    assert bound <= len(np.setxor1d(x, y))


def test_sketches_tell_unlike_sets_apart():
    members = mixed(np.arange(1, 1_001, dtype=np.uint64))
    # Sets of 500 that share 80 % of all their members differ in at most 111.
    assert least_difference(odd_sketch(members[:500]), odd_sketch(members[250:750])) > 111
