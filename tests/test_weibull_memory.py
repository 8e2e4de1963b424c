"""Tests that Weibull solver memory usage does not grow with the number of turbines in a batch."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from gustline.models import weibull


def test_large_batch_uses_bounded_memory_and_matches_single_row_fits(monkeypatch):
    monkeypatch.setattr(weibull.F, "pandas_udf", lambda schema: lambda func: func)
    samples = np.random.default_rng(1).exponential(size=(2_000, 300))
    batch = [
        pd.Series(list(values))
        for values in (np.ones_like(samples), samples, samples / 1000)
    ]
    tracemalloc.start()
    fits = weibull._solve_weibull_params(*batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * samples.nbytes
    assert len(fits) == len(samples)
    for row in (0, 777, 1_999):
        single_row_fit = weibull._solve_weibull_params(
            *(column[row : row + 1] for column in batch)
        )
        np.testing.assert_allclose(fits.iloc[row], single_row_fit.iloc[0], rtol=1e-9)
