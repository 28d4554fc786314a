"""Tests for token encoding, counting and packing against tokenizer libraries and brute force."""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitewarden.llm import packing
from sitewarden.llm.corpus import tokenizer_file
from sitewarden.llm.packing import PackingCosts, choose_cuts, pack_documents
from sitewarden.llm.queries import (
    TIKTOKEN_RANKS,
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
)
from sitewarden.llm.sentencepiece_codec import PieceModel, decode_pieces, encode_pieces
from sitewarden.llm.token_counts import apply_edits, count_tokens, with_edits
from sitewarden.llm.word_encoder import TOKEN_ID, WordEncoder
from sitewarden.llm.words import WordCache
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, rows_of

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "\n",
    "\n\n",
    "\t",
    "'",
    "'s",
    "'ll",
    "the",
    "ing",
    "In",
    "42",
]
FRAGMENTS += [
    ".",
    "é",
    "ß",
    "梦",
    "😀",
    "\U0010fffd",
    "\xa0",
    "\x1c",
    "<s>",
    "<|endoftext|>",
]
EDITS_SCHEMA = "doc_id long, edit_nr int, start long, length long, replacement string"


def generate_random_text(rng, max_fragments=40):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def make_tokenizer_rows():
    rng = random.Random(1)
    return make_edge_case_rows() + [
        (doc_id, generate_random_text(rng)) for doc_id in range(100, 400)
    ]


def test_encoding_matches_sentencepiece_and_round_trips(spark):
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    rows = make_tokenizer_rows()
    processor = SentencePieceProcessor(model_file=path)
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, rows, "ids", "decoded"), path), path
    )
    assert_same_rows(
        decoded_df,
        [(n, t, None if t is None else processor.encode(t), t) for n, t in rows],
    )
    assert (
        decode_pieces(encode_pieces(make_documents_df(spark, []), path), path).collect()
        == []
    )


def test_adjacent_piece_merges_match_sentencepiece():
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    rng = random.Random(5)
    processor = SentencePieceProcessor(model_file=path)
    pieces = processor.id_to_piece(list(range(259, processor.get_piece_size())))
    texts = [piece + rng.choice([piece, *rng.sample(pieces, 3)]) for piece in pieces]
    model = PieceModel.load(path)
    assert model.encode(pa.array(texts)).to_pylist() == processor.encode(texts)
    assert model.encode(pa.array(["", None])).to_pylist() == [[], None]


def test_encodes_long_text_without_spaces_and_verifies_round_trip(spark):
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    texts = ["梦のthing" * 30_000, "a▁b", None]
    encoded_df = encode_pieces(
        make_documents_df(spark, enumerate(texts)), path, verify=True
    )
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [(encode(texts[0]), True), (encode(texts[1]), False), (None, True)]
    assert_same_rows(encoded_df.select("ids", "round_trip"), expected)


def test_decodes_special_and_invalid_token_ids(spark):
    cases = [
        ([1, 272, 2], "the"),
        ([272, None, 99_999], "the ⁇  ⁇ "),
        ([258], "\ufffd"),
        ([], ""),
    ]
    ids_df = spark.createDataFrame([(ids,) for ids, _ in cases], "ids array<long>")
    assert_same_rows(decode_pieces(ids_df, tokenizer_file(SENTENCEPIECE_MODEL)), cases)


def test_unigram_model_selects_highest_scoring_segmentation():
    # Appending a second trainer_spec with model_type 1 yields a unigram model with the same pieces.
    model_proto = (
        Path(tokenizer_file(SENTENCEPIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(processor.get_piece_size())
    }

    def compute_best_score(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = [
        " " + word
        for word in set(generate_prose(2000).lower().replace(".", "").split())
    ]
    for word, ids in PieceModel(model_proto).segment(words):
        pieces = processor.id_to_piece(np.frombuffer(ids, "<i4").tolist())
        assert "".join(pieces) == "▁" + word[1:]
        assert sum(map(scores.get, pieces)) == compute_best_score("▁" + word[1:])


def test_word_cache_stays_bounded_and_returns_correct_values():
    cache = WordCache(
        lambda words: [(word, word.upper()) for word in words], capacity=3
    )
    for words in ("abcde", "ab", "cdef", "uvwxyz", "uv"):
        cached = cache.covering(list(words))
        assert "".join(map(cached.get, words)) == words.upper()
        assert len(cached) <= 3 + len(words)


@pytest.fixture(scope="module")
def recount():
    """Return a token counter that encodes the full text with an independent library."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("segment_chars", [1, 6, 256])
def test_incremental_token_counts_match_full_recount(spark, recount, segment_chars):
    ranks_path = tokenizer_file(TIKTOKEN_RANKS)
    rows = make_tokenizer_rows()
    rng = random.Random(2)
    counts_df = count_tokens(
        make_documents_df(spark, rows, "edits", "n_tokens"), ranks_path, segment_chars
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), [(n, recount(t)) for n, t in rows]
    )

    for _ in range(2):
        edits = [
            (
                doc_id,
                edit_nr,
                rng.randint(-2, 120),
                rng.choice([0, 1, 3, 50]),
                generate_random_text(rng, 6),
            )
            for doc_id in (*range(1, 11), 50, *range(110, 400))
            for edit_nr in range(6)
        ] + [
            (3, 9, None, None, None),
            (None, 0, 0, 0, "lost"),
            (4, 9, 2, 0, generate_prose(500)),
        ]
        pending_df = with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA))
        counts_df = apply_edits(pending_df, ranks_path, segment_chars, counted=True)
        for i, (doc_id, text) in enumerate(rows):
            text = text or ""
            for edit_doc_id, _, start, length, replacement in edits:
                if edit_doc_id == doc_id and edit_doc_id is not None:
                    start = max(start or 0, 0)
                    text = (
                        text[:start]
                        + (replacement or "")
                        + text[start + (length or 0) :]
                    )
            rows[i] = doc_id, text
    expected = [(doc_id, text, recount(text)) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_edit_reencodes_only_nearby_text(spark, recount):
    ranks_path = tokenizer_file(TIKTOKEN_RANKS)
    docs_df = make_documents_df(
        spark, [(1, generate_prose(30_000)), (2, " " * 1_100_000)], "char_sums"
    )
    edits_df = spark.createDataFrame([(1, 1, 90_000, 10, "new")], EDITS_SCHEMA)
    edited, blank = (
        apply_edits(with_edits(docs_df, edits_df), ranks_path)
        .orderBy("doc_id")
        .collect()
    )
    assert 0 < edited.reencoded_chars < 600
    assert (blank.reencoded_chars, blank.n_tokens) == (0, 1_100_000)
    assert (edited.n_tokens_before, edited.n_tokens) == (
        recount(generate_prose(30_000)),
        recount(edited.text),
    )
    empty_df = count_tokens(make_documents_df(spark, []), ranks_path)
    assert apply_edits(with_edits(empty_df, edits_df), ranks_path).collect() == []


def test_count_tree_is_reused_only_when_enabled_and_consistent_with_text(spark):
    trees = [
        ([0, 5], [0, 99]),
        ([5], [99]),
        ([0, 4], [0, 99]),
        ([0, 5, 2, 3], [0, 99, 1, None]),
    ]
    rows = [(doc_id, "a b c", *tree) for doc_id, tree in enumerate(trees)]
    schema = "doc_id long, text string, char_sums array<int>, token_sums array<int>"
    pending_df = with_edits(
        spark.createDataFrame(rows, schema), spark.createDataFrame([], EDITS_SCHEMA)
    )
    for counted, expected in ((False, [3, 3, 3, 3]), (True, [99, 3, 3, 3])):
        result_df = apply_edits(
            pending_df, tokenizer_file(TIKTOKEN_RANKS), counted=counted
        )
        assert rows_of(result_df, "doc_id", "n_tokens_before") == list(
            enumerate(expected)
        )


@pytest.mark.parametrize("folds", [True, False])
def test_per_word_encoding_matches_full_text_encoding(folds):
    tokenizer_json = Path(tokenizer_file(PACKING_TOKENIZER)).read_text("utf-8")
    rng = random.Random(4)
    fragments = [
        *FRAGMENTS,
        *",!?)*#|<>-JİΣ\u030c\u0338\f\x85",
        "'S",
        "<|ENDOFTEXT|>",
        "ᄒ",
        "ᅡ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoder = WordEncoder(tokenizer_json, folds)
    actual = [
        np.frombuffer(ids.as_py(), TOKEN_ID)
        for ids in encoder.encode(pa.array(texts), 2)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in actual] == [
        [*encoding.ids, 2] for encoding in expected
    ]
    assert encoder.encode(pa.array(["", " "]), 2).to_pylist() == [b"\2\0\0\0"] * 2


def test_choose_cuts_minimises_total_cost():
    rng, window = random.Random(3), 10
    for _ in range(200):
        positions = [0, *itertools.accumulate(rng.randint(1, 7) for _ in range(9))]
        penalties = dict(zip(positions, rng.choices([0, 2, 15], k=10), strict=True))
        chosen_cuts = choose_cuts(positions, list(penalties.values()), window)
        masks = itertools.product([False, True], repeat=8)
        candidates = [
            [0, *itertools.compress(positions[1:-1], mask), positions[-1]]
            for mask in masks
        ]
        costs = {
            tuple(cuts): sum(
                window - (b - a) + penalties[b] for a, b in itertools.pairwise(cuts)
            )
            for cuts in candidates
            if np.diff(cuts).max() <= window
        }
        assert costs[tuple(chosen_cuts)] == min(costs.values())


def unpack_documents(pieces, window):
    """Validate the layout of packed pieces and reassemble them into documents, in order."""
    docs, sequence_lengths = [], {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, doc_tokens, ids = docs[-1]
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            doc_id,
            doc_tokens,
            len(ids),
        )
        ids += np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.start + piece.length
    assert max(sequence_lengths.values()) <= window
    assert all(doc_tokens == len(ids) for _, doc_tokens, ids in docs)
    return [(doc_id, ids) for doc_id, _, ids in docs]


def test_packed_sequences_contain_all_documents_in_order(spark):
    path = tokenizer_file(PACKING_TOKENIZER)
    rows = make_tokenizer_rows() + [
        (70, generate_prose(9, seed)) for seed in range(200)
    ]
    docs_df = make_documents_df(spark, rows, "block", "place", "ids", "start")
    packed_df = pack_documents(
        docs_df, path, 2, PackingCosts(window=128), block_tokens=500
    )
    actual = unpack_documents(packed_df.collect(), 128)

    encode = Tokenizer.from_file(path).encode
    expected = [
        (n, [*encode(text or "", add_special_tokens=False).ids, 2]) for n, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    hot_key_blocks = {
        row.sequence_id >> 32 for row in packed_df.filter("doc_id = 70").collect()
    }
    assert len(hot_key_blocks) > 3

    repacked_df = pack_documents(
        docs_df.repartition(7), path, 2, PackingCosts(window=128), block_tokens=500
    )
    assert_same_rows(repacked_df, rows_of(packed_df))
    assert pack_documents(docs_df.limit(0), path, 2).collect() == []


@pytest.mark.parametrize("tokens", [1, 4, 11])
def test_short_documents_pack_into_fewest_sequences(spark, tokens):
    text_col = lit("a " * (tokens - 1) or None).cast("string")
    docs_df = spark.range(40_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    pieces = pack_documents(docs_df, tokenizer_file(PACKING_TOKENIZER), 2).collect()
    assert [(n, len(ids)) for n, ids in unpack_documents(pieces, 4096)] == [
        (doc_id, tokens) for doc_id in range(40_000)
    ]
    assert len({piece.sequence_id for piece in pieces}) == -(-40_000 * tokens // 4096)


def test_partial_sequence_carries_over_to_next_batch(monkeypatch):
    monkeypatch.setattr(packing, "_BYTES_AT_ONCE", 1)
    docs = [(doc_id, [9, 9, 9, 9, 7] * (1 + doc_id % 7)) for doc_id in range(70)]
    encoded = [np.array(ids, TOKEN_ID).tobytes() for _, ids in docs]
    batch = pa.record_batch({"block": [0] * 70, "doc_id": range(70), "ids": encoded})
    output_batches = packing._pack_partition(
        [7], PackingCosts(window=20, sentence_penalty=1), [batch]
    )
    make_piece = Row(
        "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"
    )
    pieces = [
        make_piece(*values)
        for columns in output_batches
        for values in zip(*columns, strict=True)
    ]
    assert unpack_documents(pieces, 20) == docs
    assert len({piece.sequence_id for piece in pieces}) == 70


def test_documents_split_at_sentence_boundaries_only_when_cost_is_lower(spark):
    path = tokenizer_file(PACKING_TOKENIZER)
    docs_df = make_documents_df(
        spark, [(doc_id, "a b c d . " * 3) for doc_id in range(3)]
    )

    def get_piece_lengths(penalty):
        packed_df = pack_documents(
            docs_df, path, 2, PackingCosts(window=27, sentence_penalty=penalty)
        )
        return [
            length
            for *_, length in rows_of(packed_df, "sequence_id", "offset", "length")
        ]

    assert get_piece_lengths(penalty=28) == [16, 16, 16]
    assert get_piece_lengths(penalty=26) == [16, 10, 6, 16]


def test_packing_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(
            make_documents_df(spark, []), tokenizer_file("byte_bpe_50k.json"), 2
        )
