import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from indexkit.llm import simple8b

VALUES = st.lists(st.one_of(st.integers(0, 1), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300)


@given(VALUES)
def test_round_trip(values):
    a = np.array(values, np.uint64)
    assert simple8b.decode(simple8b.encode(a), len(a)).tolist() == values


def test_small_values_share_words():
    assert len(simple8b.encode(np.zeros(600, np.uint64))) == 8 * 11
    assert len(simple8b.encode(np.full(40, 30_000))) == 8 * 11
