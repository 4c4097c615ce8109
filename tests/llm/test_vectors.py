import numpy as np
import pytest

from spellgrid.llm.vectors import sort_with_indices


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize(
    "kind, least, most",
    [
        (np.int64, 7, 900),
        (np.int64, 0, 2**63),
        (np.uint64, 0, 2**64),
        (np.uint64, 2**63, 2**63 + 900),
    ],
)
def test_sort_is_stable_when_keys_differ_only_in_low_bits(size, kind, least, most):
    rng = np.random.default_rng(size)
    base_keys = rng.integers(least, most - 64, 50, kind)
    keys = rng.choice(base_keys, size) + rng.integers(0, 64, size, kind)
    sorted_keys, indices = sort_with_indices(keys)
    assert sorted_keys.dtype == kind
    assert sorted_keys.tolist() == sorted(keys.tolist())
    assert indices.tolist() == np.argsort(keys, kind="stable").tolist()
