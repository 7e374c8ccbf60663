import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import queries
from tagtide.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, _Codec, decode, encode
from tagtide.llm.tables import DOCUMENTS
from tests.helpers import make_df, collect_sorted_rows, write_table
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    generate_text,
)

TEXTS = [
    *ODD_TEXTS,
    "it's <|endoftext|>  we'll\n\n see ",
    generate_text(1, 60_000),
    "日本語。" * 50_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def plain(vocabulary):
    pairs = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_cutter(vocabulary):
    return _Codec(vocabulary, piece_chars=2)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("as'tl1 \t\n\r\x0b\x1c\x85 　.,。日の😀́!", max_size=30))
def test_chunking_does_not_change_tokens(eager_cutter, plain, text):
    assert eager_cutter.encode_all(pa.array([text])).to_pylist() == [
        plain.encode_ordinary(text)
    ]


def test_query_digests_match_reference_encoding(spark, plain, tmp_path):
    data_dir = write_table(
        tmp_path, DOCUMENTS, [make_document(*pair) for pair in enumerate(TEXTS)]
    )
    expected = []
    for doc_id, text in enumerate(TEXTS):
        token_ids = plain.encode_ordinary(text or "")
        serialized_ids = ",".join(map(str, token_ids))
        digests = (
            sha256(part.encode()).hexdigest() for part in (serialized_ids, text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(queries.token_round_trips(spark, data_dir)) == expected


def test_encode_decode_round_trips_every_row(spark, vocabulary):
    docs = make_documents_df(
        spark, [*ODD_TEXTS, make_document(None, "twice"), make_document(None, "twice")]
    )
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(decode(encode(docs, vocabulary), vocabulary))
    ]
    assert decoded == [(text or "").encode() for text in [*ODD_TEXTS, "twice", "twice"]]


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(spark, vocabulary, plain):
    rows = [(1, [plain.encode_single_token(b"\xf0")]), (2, None), (3, [])]
    tokens_df = make_df(spark, "doc_id bigint, token_ids array<int>", rows)
    assert collect_sorted_rows(decode(tokens_df, vocabulary)) == [
        (1, b"\xf0"),
        (2, b""),
        (3, b""),
    ]
