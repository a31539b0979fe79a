"""Tests for n-best segmentation against a reference and SentencePiece, and for round trips."""

import random
import struct
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode
from sentencepiece import SentencePieceProcessor

from tallyvane.llm import batches, jobs, lattice
from tallyvane.llm.encoding import alternative_ids, decode_documents, encode_documents
from tallyvane.llm.lattice import best_segmentations
from tallyvane.llm.vocabulary import Vocabulary
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, numbered, generate_prose

# Synthetic unigram vocabulary. The scores are irregular so that different paths rarely tie.
PIECES = "▁ a b c ab bc ca abc ▁a ▁ab ▁c cab aa é".split()
SCORES = [
    -1 - (index * 0.7548776662) % 3 - index**2 / 97 for index in range(len(PIECES))
]

TEXTS = st.text("thein  rs.=\né▁日𝔘", max_size=30) | st.text(max_size=8)


@pytest.fixture(scope="module")
def model_file() -> str:
    return jobs.default_model_file()


@pytest.fixture(scope="module")
def model(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> Vocabulary:
    return Vocabulary.load(model_file)


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """Write ``PIECES`` to a model file as protobuf records of text, score and piece type."""

    def serialise_piece(piece: str, score: float, piece_type: int) -> bytes:
        text = piece.encode()
        body = bytes(
            [0x0A, len(text), *text, 0x15, *struct.pack("<f", score), 0x18, piece_type]
        )
        return bytes([0x0A, len(body)]) + body

    records = [
        serialise_piece("<unk>", 0, 2),
        *(serialise_piece(*entry, 1) for entry in zip(PIECES, SCORES)),
    ]
    path = Path(tmp_path_factory.mktemp("model"), "unigram.model")
    path.write_bytes(b"".join(records))
    return str(path)


def n_best(
    vocabulary: Vocabulary, texts: list[str], n: int
) -> list[list[tuple[float, list[int]]]]:
    prepared = [vocabulary.prepare(text.encode()) for text in texts]
    ids, scores, alternatives = best_segmentations(vocabulary, prepared, n)
    results = []
    for best_path, score, text_alternatives in zip(
        ids.to_pylist(), scores, alternatives
    ):
        results.append([(score, best_path)])
        for alternative in text_alternatives:
            path = list(best_path)
            for start, length, replacement in reversed(alternative.edits):
                path[start : start + length] = replacement
            results[-1].append((alternative.score, path))
    return results


def edge_score(
    vocabulary: Vocabulary, model: SentencePieceProcessor, prefix: bytes, piece: int
):
    """Return a piece's score, penalised unless SentencePiece ends ``prefix`` with that piece."""
    if model.is_byte(piece):
        return vocabulary.scores[piece]
    # An out-of-vocabulary character replaces the space marker and isolates the dummy prefix space.
    bpe_ids = model.encode("𝔘" + prefix.decode().replace("▁", "𝔘"))
    return vocabulary.scores[piece] - vocabulary.detour_penalty * (bpe_ids[-1] != piece)


def path_score(
    vocabulary: Vocabulary, model: SentencePieceProcessor, path: list[int]
) -> float:
    prefixes = accumulate(vocabulary.surfaces[piece].as_py() for piece in path)
    return sum(edge_score(vocabulary, model, *edge) for edge in zip(prefixes, path))


def compute_n_best_scores(
    vocabulary: Vocabulary, model: SentencePieceProcessor, text: str, n: int
) -> list:
    """Compute reference scores by keeping the n best at every character offset of the text."""
    text = " " + text if text else ""
    top_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(end):
            surface = text[start:end].encode()
            if surface in vocabulary.ids:
                score = edge_score(
                    vocabulary, model, text[:end].encode(), vocabulary.ids[surface]
                )
                candidates += [s + score for s in top_scores[start]]
            elif start == end - 1:
                candidates += [
                    s + vocabulary.scores[vocabulary.unknown_id]
                    for s in top_scores[start]
                ]
        top_scores.append(sorted(candidates, reverse=True)[:n])
    return top_scores[-1]


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 12))
def test_n_best_paths_are_optimal_distinct_and_reversible(vocabulary, model, texts, n):
    batch_results = n_best(vocabulary, texts, n)
    for threshold in (0, 1000):
        with patch.object(lattice, "_FEW_SEGMENTS", threshold):
            assert [n_best(vocabulary, [text], n)[0] for text in texts] == batch_results
    for text, segmentations in zip(texts, batch_results):
        scores, paths = zip(*segmentations)
        assert list(scores) == compute_n_best_scores(vocabulary, model, text, n)
        assert list(scores) == [path_score(vocabulary, model, path) for path in paths]
        assert len(set(map(tuple, paths))) == len(paths)
        assert set(vocabulary.decode(pa.array(paths, pa.list_(pa.int32())))) == {
            text.encode()
        }


@pytest.mark.parametrize("text", ["abcab", "  cab   abc aab ", "abxcé ca", "a"])
def test_unigram_n_best_matches_sentencepiece(unigram_file, text):
    vocabulary = Vocabulary.load(unigram_file)
    expected_paths = SentencePieceProcessor(
        model_file=unigram_file
    ).nbest_encode_as_ids(text, 6)
    scores, paths = zip(*n_best(vocabulary, [text], 6)[0])
    assert paths[0] == expected_paths[0]
    assert scores == pytest.approx(
        [sum(vocabulary.scores[path]) for path in expected_paths]
    )


def test_common_words_match_bpe_encoding(vocabulary, model_file):
    text = "The international committee reviewed the government's economic strategy yesterday."
    assert n_best(vocabulary, [text], 1)[0][0][1] == SentencePieceProcessor(
        model_file
    ).encode(text)


def test_repeated_and_concatenated_pieces_match_sentencepiece(vocabulary, model):
    rng = random.Random(0)
    pieces = [surface.decode() for surface in vocabulary.ids]
    runs = [
        unit * count
        for unit in [*" -=.*al0\n", "ab", "in", " a"]
        for count in range(70)
    ]
    concatenated = ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts = [*pieces, *runs, *concatenated, "".join(rng.choices("acgt", k=5000))]
    assert [result[0][1] for result in n_best(vocabulary, texts, 1)] == model.encode(
        texts
    )


def test_job_matches_sentencepiece_encoding_and_decoding(
    spark, small_dir, model, vocabulary
):
    texts = dict(
        as_tuples(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    for row in jobs.piece_encodings(spark, small_dir).collect():
        assert row.token_ids == model.encode(texts[row.doc_id])
        assert row.round_trip and model.decode(row.token_ids) == texts.pop(row.doc_id)
        assert row.n_tokens == len(row.token_ids)
        assert row.score == vocabulary.scores[row.token_ids].sum()
    assert not texts


def test_all_segmentations_of_edge_case_and_long_texts_round_trip(
    corpus, model_file, monkeypatch
):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 1000)
    rows = [
        *numbered([*EDGE_CASE_TEXTS, " a ▁ <s> b  ", generate_prose(1, 50_000)]),
        (None, "a"),
        (None, "a"),
    ]
    encoded_df = encode_documents(corpus(rows), model_file, n_best=5)
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(decode_documents(encoded_df, model_file), expected)
    exploded_df = encoded_df.select(
        "doc_id", "token_ids", explode("alternatives").alias("other")
    )
    alternatives_df = exploded_df.withColumn(
        "token_ids", alternative_ids(col("token_ids"), col("other"))
    )
    decoded = as_tuples(decode_documents(alternatives_df, model_file))
    assert len(decoded) > 20 and set(decoded) <= set(expected)
    assert encoded_df.filter(~col("round_trip")).isEmpty()


def test_normalising_model_flags_lossy_round_trips(frame, unigram_file):
    docs_df = frame([(1, "ab c"), (2, "ab  c"), (3, "x")], "doc_id long, text string")
    result_df = encode_documents(docs_df, unigram_file).select("doc_id", "round_trip")
    assert_rows(result_df, [(1, True), (2, False), (3, False)])


def test_decoding_skips_nulls_and_control_ids(frame, model_file, vocabulary):
    word_id = vocabulary.ids[b" the"]
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    rows = [(1, None), (2, [1, word_id, None, word_id, 2]), (3, [invalid_byte_id])]
    decoded_df = decode_documents(
        frame(rows, "doc_id long, token_ids array<int>"), model_file
    )
    assert_rows(decoded_df, [(1, ""), (2, "the the"), (3, "�")])
