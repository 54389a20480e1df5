import math
import random
import struct
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import packing
from millrace.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.support import documents, generate_prose, with_colliding_columns
from tests.support import assert_rows, collect_rows


def brute_force_offsets(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            loads.remove(offsets[-1])
        if offsets[-1] + length < capacity:
            if len(loads) == max_open_bins:
                loads.remove(max(loads))
            loads.append(offsets[-1] + length)
    return offsets


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_open_bins_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    loads = defaultdict(int)
    offsets = []
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert offset == loads[bin_id]
        loads[bin_id] += length
        offsets.append(offset)
    assert offsets == brute_force_offsets(lengths, 12, max_open_bins)


def test_packing_is_lossless_dense_and_deterministic(
    spark, code, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_DOCUMENTS_PER_STREAM", 200)
    rng = random.Random(0)
    texts = [generate_prose(int(rng.lognormvariate(3, 1)), seed) for seed in range(600)]
    texts += [
        None,
        "",
        " a" * 127,
        " a" * 128,
        " a" * 255,
        generate_prose(40_000, "long"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    pieces = pack_documents(
        with_colliding_columns(documents(spark, rows)),
        code.encode,
        capacity=128,
        end_id=9,
    )

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        ends = range(len(token_ids) % 128 or 128, len(token_ids) + 1, 128)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    struct.pack(f"<{end - start}I", *token_ids[start:end]),
                )
            )
    assert_rows(pieces.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for piece in pieces.orderBy("offset").collect():
        assert (
            len(sequences[piece.sequence_id])
            == 4 * piece.offset
            <= 4 * (128 - piece.length)
        )
        sequences[piece.sequence_id] += piece.token_ids
    assert len(sequences) <= 1.02 * math.ceil(sum(row[3] for row in expected) / 128)
    assert_rows(assemble_sequences(pieces).drop("piece_lengths"), sequences.items())

    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=7), code.encode, capacity=128, end_id=9
    )
    assert collect_rows(repacked_df) == collect_rows(pieces)
