from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCS_SCHEMA,
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
)
from wattledger.llm.bpe import DEFAULT_TOKENIZER, BpeCodec
from wattledger.llm.queries import token_digests
from wattledger.llm.transducer import Transducer, compile_lexicon


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *"aAeé'sStT1 \n\t.!<|>İΣß\x1c\x85\xa0́ 中😀\0",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "'ll",
        "the",
    ]
    code_points = [
        *range(0x300),
        *rng.sample([*range(0x300, 0xD800), *range(0xE000, 0x20000)], 1000),
    ]
    return [
        *(
            None,
            "",
            " \n",
            "a" * 5001,
            "ha" * 999,
            "!" * 77,
            generate_text(1, 3000).replace(" ", ""),
            generate_text(2, 60_000),
        ),
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
        " ".join(
            f"{chr(code_point)} A{chr(code_point)}b 1{chr(code_point)}."
            for code_point in code_points
        ),
    ]


def test_transducer_returns_ids_for_known_words_and_null_for_unknown():
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\0\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    entries = {
        word: [rng.randrange(3) for _ in range(rng.randint(1, 3))]
        for word in words[::2]
    }
    for lexicon in (entries, {}):
        actual = Transducer(compile_lexicon(lexicon)).look_up(pa.array(words))
        assert actual.to_pylist() == [lexicon.get(word) for word in words]


def test_transducer_shares_suffixes():
    stems = {b"t": 1, b"w": 2, b"b": 3}
    suffixes = {b"alked": 7, b"alking": 8}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Expected states: initial, one each after the stem, a, l, k, e, i and n, end-of-word, and final.
    assert Transducer(compile_lexicon(entries)).n_states == 10


@pytest.mark.parametrize("lexicon_words", [0, 2000])
def test_codec_matches_reference_tokenizer_for_any_lexicon_size(
    spark, library, lexicon_words
):
    texts = generate_edge_case_texts()
    docs_df = create_df(
        spark,
        [(None, text, "x") for text in texts + texts[-3:]],
        DOCS_SCHEMA + ", token_ids string",
    )
    codec = BpeCodec.for_corpus(docs_df, lexicon_words=lexicon_words)
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (
            ids,
            library.decode(ids, skip_special_tokens=False),
        )


def test_handles_empty_input_and_unknown_token_ids(spark, library):
    codec = BpeCodec.for_corpus(create_df(spark, []))
    assert codec.encode(create_df(spark, [])).collect() == []
    tokens_df = create_df(
        spark, [(None,), ([],), ([5, None, -1, 10**6, 300],)], "token_ids array<int>"
    )
    assert [row.decoded for row in codec.decode(tokens_df).collect()] == [
        "",
        "",
        library.decode([5, 10**6, 300]),
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        BpeCodec.for_corpus(
            create_df(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        )


def test_digests_match_reference_tokenizer_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert to_multiset(token_digests(spark, sample_dir).collect()) == to_multiset(
        expected
    )
