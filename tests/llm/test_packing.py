import os
import zlib
from collections import defaultdict
from operator import le, sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenantlens.llm import jobs, packing
from tenantlens.llm.packing import (
    SequenceLimits,
    dot_product_packing,
    pack_conversations,
    pack_sequences,
)
from tenantlens.llm.tokenizing import BatchTokenizer
from tests.llm.texts import prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"ab1.,'é日😀  \n\t\r\x0b\x1c\0\x85\xa0\u2003\u2028\u3000“",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def forgetful(tokenizer_path):
    return BatchTokenizer(
        Path(tokenizer_path).read_text(encoding="utf-8"), max_words=40
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(batch_tokenizer, texts):
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, forgetful, texts):
    assert encode_texts(forgetful, texts) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json")
    texts = ["Two  WORDS, é\n", ""]
    expected = [encode_text(Tokenizer.from_file(path), text) for text in texts]
    assert (
        encode_texts(BatchTokenizer(Path(path).read_text(encoding="utf-8")), texts)
        == expected
    )


@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 10)), min_size=1)
)
def test_packs_each_item_once_and_fills_bins_until_nothing_fits(items):
    demands = np.array(items)
    capacity = np.array([20, 3, 10])
    bins = dot_product_packing(demands, capacity)
    assert sorted(sum(bins, [])) == list(range(len(items)))
    for i, bin_items in enumerate(bins):
        remaining = capacity - demands[bin_items].sum(axis=0)
        assert (remaining >= 0).all()
        assert not any(
            (demands[item] <= remaining).all() for item in sum(bins[i + 1 :], [])
        )


@given(
    st.lists(st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)), min_size=1)
)
def test_packing_matches_greedy_dot_product_reference(items):
    capacity = (16, 4, 8)
    pending = dict(enumerate(items))
    expected = []

    def dot_product(item):
        return sum(
            size * avail / cap**2
            for size, avail, cap in zip(items[item], free, capacity)
        )

    while pending:
        free, bin_items = capacity, []
        while candidates := [
            n for n, demand in pending.items() if all(map(le, demand, free))
        ]:
            bin_items.append(max(candidates, key=dot_product))
            free = tuple(map(sub, free, pending.pop(bin_items[-1])))
        expected.append(bin_items)
    assert dot_product_packing(np.array(items), np.array(capacity)) == expected


def test_pairs_items_with_complementary_demands():
    demands = np.array([(6, 1, 1)] * 4 + [(4, 1, 4)] * 4)
    bins = dot_product_packing(demands, np.array([10, 4, 5]))
    assert bins == [[4, 0], [5, 1], [6, 2], [7, 3]]


def test_instruction_data_round_trips_within_all_limits(
    docs, tokenizer, tokenizer_path
):
    # The prompts and answers are synthetic.
    rows = [(n, prose(n % 17, n), prose(n % 5, -n)) for n in range(300)]
    rows += [(300, None, None), (301, prose(3000, 1), prose(200, 2))]
    df = docs(rows, "doc_id long, text string, question string")
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=70, pool=50)
    pieces = defaultdict(list)
    sequences = pack_sequences(
        df, tokenizer_path, 9, limits, prompt_col="question"
    ).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        pos = 0
        assert len(ids) == sequence.n_tokens <= 96 and len(sequence.pieces) <= 4
        assert (
            sum(piece.loss_tokens for piece in sequence.pieces)
            == sequence.loss_tokens
            <= 70
        )
        for piece in sequence.pieces:
            assert piece.offset == pos
            pos += piece.length
            mask = [False] * (piece.length - piece.loss_tokens) + [
                True
            ] * piece.loss_tokens
            pieces[piece.id].append(
                (piece.start, list(zip(ids[piece.offset : pos], mask)))
            )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    for doc_id, text, question in rows:
        answer = [(token, True) for token in [*encode_text(tokenizer, text), 9]]
        expected = [
            (token, False) for token in encode_text(tokenizer, question)
        ] + answer
        assert [
            token for _, span in sorted(pieces[doc_id]) for token in span
        ] == expected
        assert (len(pieces[doc_id]) == 1) == (len(expected) <= 96 and len(answer) <= 70)


def unpack_sequences(sequences):
    """Reassemble packed pieces into an ordered list of (token, loss mask bit) pairs per ID."""
    pieces = defaultdict(list)
    for sequence in sequences:
        mask = np.unpackbits(np.frombuffer(sequence.loss_mask, np.uint8)).tolist()
        tokens = list(zip(np.frombuffer(sequence.token_ids, "<u4").tolist(), mask))
        for piece in sequence.pieces:
            pieces[piece.id].append(
                (piece.start, tokens[piece.offset :][: piece.length])
            )
    return {
        key: [token for _, span in sorted(spans) for token in span]
        for key, spans in pieces.items()
    }


def test_conversation_loss_mask_covers_assistant_turns_and_each_limit_is_binding(
    docs, tokenizer, tokenizer_path
):
    # The chat turns are synthetic.
    templates = [[("user", 0)]] * 9 + [
        [("system", 2), ("user", 4), ("assistant", 1)]
    ] * 5
    templates += [[("assistant", 2), ("user", 0), ("assistant", 2)]] * 9 + [
        [("assistant", 60)]
    ]
    rows = [
        (conv_id, turn, role, prose(size, (conv_id, turn)))
        for conv_id, template in enumerate(templates)
        for turn, (role, size) in enumerate(template)
    ]
    rows += [(None, None, None, None), *[(None, 0, "assistant", None)] * 2]
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=32)
    sequences = pack_conversations(
        docs(rows[::-1], TURNS_SCHEMA), tokenizer_path, 9, limits
    ).collect()

    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        has_loss = role == "assistant"
        expected[conv_id] += [
            (token, 0) for token in encode_text(tokenizer, f"\n{role or ''}:\n")
        ]
        expected[conv_id] += [
            (token, has_loss) for token in encode_text(tokenizer, text) + [9] * has_loss
        ]
    assert unpack_sequences(sequences) == expected

    usage = np.array(
        [(seq.n_tokens, len(seq.pieces), seq.loss_tokens) for seq in sequences]
    )
    demands = [[(p.length, 1, p.loss_tokens) for p in seq.pieces] for seq in sequences]
    exceeded = {
        tuple(usage[i] + later_demand > (96, 4, 32))
        for i in range(len(usage))
        for later_demand in sum(demands[i + 1 :], [])
    }
    assert (usage <= (96, 4, 32)).all() and exceeded >= set(
        map(tuple, np.eye(3, dtype=bool))
    )


def test_splits_oversized_conversation_into_bounded_chunks(
    docs, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(packing, "EXAMPLE_BYTES", 640)
    turns_df = docs([(1, turn, "assistant", "a") for turn in range(95)], TURNS_SCHEMA)
    pieces = (
        pack_conversations(turns_df, tokenizer_path, 9)
        .selectExpr("inline(pieces)")
        .collect()
    )
    assert sorted(piece.loss_tokens for piece in pieces) == [10] + [20] * 9
    assert pack_conversations(docs([], TURNS_SCHEMA), tokenizer_path, 9).isEmpty()


def test_handles_null_ids_duplicate_rows_and_empty_input(docs, tokenizer_path):
    df = docs([(None, "a"), (1, None), (1, None)], partitions=1)
    (sequence,) = pack_sequences(df, tokenizer_path, 1).collect()
    assert [(piece.id, piece.length) for piece in sequence.pieces] == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert pack_sequences(docs([]), tokenizer_path, 1).isEmpty()


def test_job_preserves_all_tokens_with_low_padding(
    spark, sample_dir, sample_texts, tokenizer
):
    pieces = sorted(jobs.packed_pieces(spark, sample_dir).collect())
    ids = {
        n: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for n, text in sample_texts
    }
    offsets = defaultdict(int)
    seq_lens = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        seq_lens[piece.sequence_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(seq_lens.values()) <= 2048 and sum(
        seq_lens.values()
    ) > 0.99 * 2048 * len(seq_lens)
