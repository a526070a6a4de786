"""Tests for packing a row's gradient and Hessian into one integer when their sums remain exact."""

import numpy as np
import pytest

from propensa.models.trees import (
    derivatives,
    pack_derivatives,
    count_packing_chunks,
    unpack_derivatives,
)


def random_derivatives(num_rows):
    rng = np.random.default_rng(1)
    return derivatives(rng.normal(size=num_rows), rng.integers(0, 2, num_rows))


def test_packing_derivatives_halves_memory_and_preserves_sums():
    grad_hess = random_derivatives(8000)
    assert pack_derivatives(grad_hess).nbytes == grad_hess.nbytes / 2
    np.testing.assert_array_equal(
        unpack_derivatives(pack_derivatives(grad_hess).cumsum()), grad_hess.cumsum()
    )


@pytest.mark.parametrize("slope", [1 + 0j, -1 + 0j, 0.25j, -0.5 + 0.25j, 9000 + 9000j])
@pytest.mark.parametrize("rows", [0, 1, 4095, 4096, 4097, 8191, 8192, 8193])
def test_packed_sums_do_not_overflow(slope, rows):
    grad_hess = np.full(rows, slope)
    np.testing.assert_array_equal(
        unpack_derivatives(pack_derivatives(grad_hess).cumsum()), grad_hess.cumsum()
    )


def test_cancelling_gradients_do_not_mask_intermediate_overflow():
    grad_hess = np.repeat([1 + 0j, -1 + 0j], 5000)
    np.testing.assert_array_equal(
        unpack_derivatives(pack_derivatives(grad_hess).cumsum()), grad_hess.cumsum()
    )


def test_large_input_splits_into_packable_chunks():
    grad_hess = random_derivatives(50_000)
    assert np.iscomplexobj(pack_derivatives(grad_hess))
    chunks = np.array_split(grad_hess, count_packing_chunks(grad_hess))
    assert not any(np.iscomplexobj(pack_derivatives(chunk)) for chunk in chunks)
