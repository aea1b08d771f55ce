"""The plan that fills sequences, on histograms of lengths."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from sparktextprep.llm.packing import plan_sequences


def lengths(n, capacity):
    """Many short pieces, fewer long ones, some that fill a sequence."""
    drawn = np.random.default_rng(7).lognormal(np.log(capacity / 6), 1.0, n)
    return Counter(np.clip(drawn, 1, capacity).astype(int).tolist())


@pytest.mark.parametrize("histogram", [{}, {512: 3}, {1: 5}, {300: 7}, {511: 4, 1: 2}, lengths(30, 512), lengths(20_000, 512)])
def test_every_piece_has_one_place(histogram):
    plan = plan_sequences(histogram, 512)
    placed = Counter()
    for times, filling in zip(plan.times, plan.fillings):
        assert times > 0 and 0 < sum(k * n for k, n in filling.items()) <= 512
        for k, n in filling.items():
            placed[k] += n * times
    assert placed == Counter(histogram)


def test_program_places_most_pieces_without_waste():
    histogram = lengths(20_000, 512)
    plan = plan_sequences(histogram, 512)
    short = sum(n for k, n in histogram.items() if k < 512)
    programmed = sum(times * sum(n for k, n in filling.items() if k < 512)
                     for times, filling in list(zip(plan.times, plan.fillings))[:plan.programmed])
    assert programmed > 0.7 * short
    assert sum(plan.times) <= 1.01 * sum(k * n for k, n in histogram.items()) / 512 + 1


def test_no_better_packing_of_a_few_pieces_exists():
    # 9 pieces whose only packing into 3 sequences takes one of each kind
    assert sum(plan_sequences({50: 3, 30: 3, 20: 3}, 100).times) == 3
