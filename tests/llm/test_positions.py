import numpy as np
import pyarrow as pa
import pytest

from tillworks.llm.branches import NO_WORD
from tillworks.llm.positions import (
    MAX_CODEBOOK_WORDS,
    Codebook,
    pack_positions,
    position_dtype,
    unpack_positions,
)


@pytest.mark.parametrize("coded", [0, 100, MAX_CODEBOOK_WORDS])
@pytest.mark.parametrize("count", [0, 1, 5000])
def test_positions_round_trip_for_any_codebook_size(coded, count):
    rng = np.random.default_rng(1)
    symbols = rng.integers(-(2**63), 2**63, 100_000)
    codebook = Codebook(rng.permutation(symbols)[:coded])
    dtype = position_dtype(70_000, 4, "doc_id")
    offsets = rng.integers(8, len(symbols), count)
    skip_counts = rng.integers(0, 4, count)
    context_lengths = rng.integers(1, 5 - skip_counts)
    nodes = rng.integers(0, 70_000, count)
    columns = [offsets, skip_counts, context_lengths], nodes, np.arange(count)
    packed = pack_positions(
        rng.integers(0, 300, count), dtype, codebook, symbols, *columns, per_row=7
    )
    shuffled = pa.table(packed).take(rng.permutation(len(packed)))

    unpacked = list(zip(*unpack_positions(shuffled, dtype, codebook), strict=True))
    assert sorted(i for *_, i in unpacked) == list(range(count))
    for node, words, symbol, i in unpacked:
        expected_context = symbols[: offsets[i] - skip_counts[i]][::-1][
            : context_lengths[i]
        ]
        assert (node, symbol) == (nodes[i], symbols[offsets[i]])
        assert list(words) == [*expected_context, *[NO_WORD] * (4 - context_lengths[i])]
