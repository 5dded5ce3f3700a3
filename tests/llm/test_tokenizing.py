import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hirehouse.llm.piece_model import (
    DEFAULT_MODEL,
    PieceType,
    PieceModel,
    load_model,
    parse_model,
)
from hirehouse.llm.tokenizing import Codec, decode, encode
from hirehouse.llm.viterbi import Lattice
from hirehouse.sources.files import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, get_sample_data_dir

# Serialized protobuf fields that override a model file's settings when appended to it.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACES_SPEC = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX_SPEC = b"\x1a\x02\x18\x00"
PRECOMPILED_CHARSMAP_SPEC = b"\x1a\x03\x12\x01x"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def jumbles(model):
    rng = random.Random(1)
    parts = [piece.replace("▁", " ") for piece in model.pieces] + [
        " ",
        "  ",
        "\n",
        "𓀀",
        "-",
        "=",
    ] * 1_000
    runs = [character * length for character in " a-=." for length in range(1, 40)]
    return [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        *runs,
        *("".join(rng.choices(parts, k=12)) for _ in range(3_000)),
    ]


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model, model_file, jumbles
):
    samples = [
        row.text
        for row in read_table(
            spark, get_sample_data_dir("sf0.001"), "documents"
        ).collect()
    ]
    texts = [
        None,
        *jumbles,
        *samples,
        *samples[:5],
        prose(1, 200_000),
        "th" * 3_000,
        "日本語" * 50_000,
    ]
    encoded = encode(
        with_extra_columns(make_documents(spark, texts), "token_ids", "_encoded"), model
    )
    rows = collect_sorted_by_id(decode(encoded, model))
    expected = SentencePieceProcessor(model_proto=model_file).encode(
        [text or "" for text in texts]
    )
    assert [row.token_ids for row in rows] == expected
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(
        row.round_trip
        and row.n_tokens == len(row.token_ids)
        and row["_encoded"] == "extra"
        for row in rows
    )


@pytest.mark.parametrize(
    "override", [REMOVE_EXTRA_WHITESPACES_SPEC, NO_DUMMY_PREFIX_SPEC]
)
def test_whitespace_options_match_sentencepiece(model_file, jumbles, override):
    model_proto = model_file + override
    codec = Codec(parse_model(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = codec.encode(pa.array(jumbles))
    assert ids.to_pylist() == reference.encode(jumbles)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == reference.decode(
        ids.to_pylist()
    )


def test_unigram_path_scores_match_sentencepiece(model_file):
    model = parse_model(model_file + UNIGRAM_MODEL_SPEC)
    words = prose(1, 500).replace("ß", "s").split()
    actual = Codec(model).encode(pa.array(words)).to_pylist()
    expected = SentencePieceProcessor(
        model_proto=model_file + UNIGRAM_MODEL_SPEC
    ).encode(words)
    assert [sum(model.scores[id_] for id_ in ids) for ids in actual] == [
        sum(model.scores[id_] for id_ in ids) for ids in expected
    ]


def test_hash_lookup_finds_every_piece_without_false_positives(model):
    lattice = Lattice(model)
    ids = {
        int(lattice.hashes[id_]): id_
        for id_, kind in enumerate(model.kinds)
        if kind == PieceType.NORMAL
    }
    probes = [0, 2**64 - 1, *(key + offset for key in ids for offset in (-1, 0, 1))]
    assert lattice.find(np.array(probes, np.uint64)).tolist() == [
        ids.get(key, lattice.nothing) for key in probes
    ]


def best_split(text, scores):
    splits = (
        [text[:end], *best_split(text[end:], scores)]
        for end in range(1, len(text) + 1)
        if text[:end] in scores
    )
    return max(splits, key=lambda pieces: sum(map(scores.get, pieces)), default=[])


def merged(text, scores):
    parts = list(text)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        i = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("is_bpe", [False, True])
def test_encoding_matches_brute_force_on_random_vocabularies(seed, is_bpe):
    rng = random.Random(seed)
    texts = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    pieces = ["a", "b", *rng.sample(texts[2:62], 35)]
    scores = {
        piece: -float(rng.randint(1, 6)) if is_bpe else -rng.random()
        for piece in pieces
    }
    model = PieceModel(
        [*pieces, "<unk>"],
        [*scores.values(), 0],
        [PieceType.NORMAL] * 37 + [PieceType.UNKNOWN],
        is_bpe,
        False,
    )
    encoded = Codec(model).encode(pa.array([*texts, "?", "??a?"]))
    actual = [[model.pieces[id_] for id_ in ids] for ids in encoded.to_pylist()]
    expected = [(merged if is_bpe else best_split)(text, scores) for text in texts]
    assert ["".join(pieces) for pieces in actual] == [*texts, "<unk>", "<unk>a<unk>"]
    # Unigram paths with the same pieces in a different order have equal scores.
    normalize = list if is_bpe else sorted
    assert list(map(normalize, actual[:-2])) == list(map(normalize, expected))


def test_decodes_special_and_invalid_ids(spark, model):
    word_id = model.pieces.index("▁the")
    byte_id = model.pieces.index("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([byte_id], "�"),
    ]
    cases.append(([0, None, -1, 10**9], " ⁇ " * 4))
    assert_rows(
        decode(
            create_df(spark, "token_ids array<int>", [(ids,) for ids, _ in cases]),
            model,
        ),
        cases,
    )


def test_literal_space_marker_fails_round_trip_and_empty_input_has_no_tokens(
    spark, model
):
    rows = collect_sorted_by_id(
        encode(make_documents(spark, ["a▁b", None]).repartition(2), model)
    )
    assert [(row.n_tokens, row.round_trip) for row in rows] == [(2, False), (0, True)]
    assert_rows(encode(make_documents(spark, []), model), [])


def test_rejects_model_with_character_normalization(model_file):
    with pytest.raises(ValueError, match="rewrite characters"):
        parse_model(model_file + PRECOMPILED_CHARSMAP_SPEC)
