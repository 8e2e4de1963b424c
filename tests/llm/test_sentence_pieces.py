from __future__ import annotations

import os
import random
from itertools import product

import pytest
import sentencepiece

from gustline.llm.jobs import document_tokens, tokenize
from gustline.llm.long_words import LongWordEncoder
from gustline.llm.piece_model import DEFAULT_MODEL, PieceModel
from gustline.llm.sentence_pieces import decode, encode
from gustline.llm.tables import read_table
from tests.llm.corpus import collect_by_id, make_documents_df, edge_case_documents


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def toy_model(scores: dict[str, float], is_bpe: bool) -> PieceModel:
    pieces = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    return PieceModel(
        pieces, tuple(range(256)), 256 + len(pieces), is_bpe, dummy_prefix=False
    )


def encoded_pieces(spark, words: list[str], model: PieceModel) -> list[list[str]]:
    id_to_piece = {token_id: piece for piece, (token_id, _) in model.pieces.items()}
    encoded = collect_by_id(encode(make_documents_df(spark, enumerate(words)), model))
    encoder = LongWordEncoder(model)
    assert [encoded[i].ids for i in range(len(words))] == list(
        map(encoder.encode, words)
    )
    return [
        [id_to_piece[token_id] for token_id in encoded[i].ids]
        for i in range(len(words))
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(8)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    texts = [
        "  two  spaces ",
        " " * 45,
        "<s><0x41>",
        "a\r\n\tb",
        "=" * 70,
        "a" * 11,
        "𐍈 ﬁ 12",
    ]
    texts += [
        "".join(rng.choices(pieces[:limit], k=40)) for limit in [60, 900, None] * 100
    ]
    rows = edge_case_documents() + [*enumerate(texts, 100)]
    result = tokenize(make_documents_df(spark, rows)).collect()
    assert len(result) == len(rows) and all(row.round_trip for row in result)
    assert {row.doc_id: row.ids for row in result} == {
        i: library.encode(t or "") for i, t in rows
    }


def test_long_words_and_literal_whitespace_marker(spark, library):
    bases = "".join(random.Random(1).choices("ACGT", k=100_000))
    words = ["a" * 1025, "-" * 2000, bases[:3000], bases, "ab" * 20_000, "é" * 3000]
    texts = [*words, f"a {bases[:1024]} b {'=' * 5001} a", "a▁b"]
    result = sorted(tokenize(make_documents_df(spark, enumerate(texts))).collect())
    assert [row.round_trip for row in result] == [True] * 7 + [False]
    assert [row.ids for row in result] == library.encode(texts)


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceModel.load()


def test_bpe_handles_arbitrary_merge_order_and_tied_scores(spark):
    rng = random.Random(3)
    multi_char_pieces = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab", repeat=n)
    ]
    pieces = ["a", "b", *rng.sample(multi_char_pieces, 20)]
    scores = {piece: float(-rng.randrange(8)) for piece in pieces}
    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]

    def reference_bpe(word: str) -> list[str]:
        parts = list(word)
        while True:
            pairs = enumerate(map("".join, zip(parts, parts[1:])))
            candidates = [
                (-scores[pair], index, pair) for index, pair in pairs if pair in scores
            ]
            if not candidates:
                return parts
            _, index, pair = min(candidates)
            parts[index : index + 2] = [pair]

    assert encoded_pieces(spark, words, toy_model(scores, True)) == list(
        map(reference_bpe, words)
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    scores = {"a": -3.0, "b": -2.5, "ab": -4.0, "ba": -3.25, "aab": -5.5, "bab": -7.0}
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("ab", repeat=n)
    ]

    def best_score(word: str) -> float:
        candidates = (
            s + best_score(word[len(p) :])
            for p, s in scores.items()
            if word.startswith(p)
        )
        return max(candidates) if word else 0.0

    paths = encoded_pieces(spark, words, toy_model(scores, False))
    assert ["".join(path) for path in paths] == words
    assert [sum(map(scores.get, path)) for path in paths] == list(
        map(best_score, words)
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, None, -4, 99_999, 2]),
        (4, [3 + 0xC3]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "n int, ids array<int>"), PieceModel.load()
    )
    assert [row.text for row in decoded_df.orderBy("n").collect()] == [
        "",
        "",
        "hello",
        "�",
    ]


def test_document_tokens_job_matches_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    result = collect_by_id(document_tokens(spark, data_dir))
    assert all(result[doc.doc_id].ids == library.encode(doc.text) for doc in docs)
    assert tokenize(make_documents_df(spark, [])).count() == 0
