"""Byte-pair encoding against tiktoken, and credentials in nested encodings."""

import base64
import bz2
import gzip
import os
import urllib.parse
import zlib

import numpy as np
import pytest
import tiktoken

from marketlens.llm import byte_pairs, secrets
from tests.llm.rows import documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(None, RANKS)


TEXTS = [None, "", " ", "a", "Hello  world's\n\n end", "naïve café 漢字 👍🏽", "=" * 3001, "ab" * 1500, " " * 500 + "x", "<|endoftext|>", "x\u0000y"]


def test_encoding_equals_the_library_and_decoding_gives_the_text_back(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, TEXTS).withColumnRenamed("source", "token_ids")
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = known.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == want
        assert row["n_tokens"] == len(want)
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_long_unbroken_pieces_equal_the_library_alone_and_in_groups(ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    letters = np.array(list("etaoinshrdluабв漢字"))
    texts = ["".join(rng.choice(letters, size)) for size in (255, 256, 300, 5_000, 40_000, *[400] * 20)]
    encoder = byte_pairs.TextEncoder(byte_pairs.PieceMerger(ranks), byte_pairs.SPLIT_PATTERN, keep_bytes=1000)
    for some in (texts[:5], texts[5:], texts):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(some)] == [known.encode_ordinary(text) for text in some]


def test_ids_outside_the_vocabulary_decode_to_null(spark, ranks):
    rows = spark.createDataFrame([(b"\xff\xff\xff\x00",), (None,), (b"",)], "token_ids binary")
    assert [r["decoded"] for r in byte_pairs.decode(rows, ranks).collect()] == [None, None, b""]


def _b64(data: bytes | str) -> str:
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


# All credentials here are made up for the tests.
SECRET = "password = hunter2hunter2"


@pytest.mark.parametrize(("hidden", "layer"), [
    (SECRET, "text"),
    (urllib.parse.quote(SECRET, safe=""), "text>url"),
    ("".join(f"\\u{ord(c):04x}" for c in SECRET), "text>unicode"),
    (_b64(SECRET), "text>base64"),
    (_b64(_b64(SECRET)), "text>base64>base64"),
    (_b64(gzip.compress(SECRET.encode())), "text>base64>compressed"),
    (urllib.parse.quote(_b64(gzip.compress(_b64(SECRET).encode())), safe=""), None),
])
def test_secrets_are_found_where_they_lie(hidden, layer):
    text = f"é before {hidden} after"
    found, partly = secrets.find_secrets(text)
    assert partly == 0
    assert [f[0] for f in found] == ["assign"]
    kind, start, end, path = found[0]
    assert path == layer or layer is None
    assert text[start:end].strip("=") in hidden and end - start >= 0.8 * len(hidden)
    assert secrets.redact(text, found).startswith("é before [REDACTED]")


def _wrapped(data: bytes, width: int = 76, gap: str = "\n") -> str:
    text = _b64(data)
    return gap.join(text[i : i + width] for i in range(0, len(text), width))


NOISE = " ".join(str(i * i) for i in range(3000)).encode()


@pytest.mark.parametrize("hidden", [
    _wrapped(gzip.compress(NOISE + SECRET.encode())),
    _wrapped(bz2.compress(NOISE + SECRET.encode()), 64, "\r\n    "),
    _b64(gzip.compress(NOISE) + gzip.compress(SECRET.encode())),
    _b64(gzip.compress(zlib.compress(NOISE + SECRET.encode()))),
    _wrapped(b"x" * 50 + b" " + SECRET.encode()),
    _b64(f"\ufeff{SECRET}\u00a0\f"),
    _b64(SECRET.encode("utf-16")),
    _b64(SECRET.encode("utf-16-be")),
    "https://host.example/reset/" + _b64(SECRET),
    "https://host.example/a-reset_" + _b64(gzip.compress(SECRET.encode())),
])
def test_encoded_data_is_read_as_a_whole(hidden):
    found, partly = secrets.find_secrets(f"before {hidden} after")
    assert [f[0] for f in found] == ["assign"] and partly == 0


def test_long_data_is_read_to_its_end(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 5000)
    monkeypatch.setattr(secrets, "OVERLAP", 500)
    for secret in (SECRET, _b64(gzip.compress(NOISE + SECRET.encode()))):
        for shift in range(0, 5000, 701):
            found, partly = secrets.find_secrets(_b64(gzip.compress(b"a, " * 9000 + b"z" * shift + b" " + secret.encode() + b" c, " * 3000)))
            assert [f[0] for f in found] == ["assign"] and partly == 0


def test_the_line_after_encoded_data_stays():
    for n in range(1, 4):
        text = _b64(gzip.compress(SECRET.encode() + b"." * n)).rstrip("=") + "\nThen more"
        assert secrets.redact(text, secrets.find_secrets(text)[0]).endswith("]\nThen more")


def test_data_that_breaks_off_is_counted_and_hidden(spark):
    broken = _b64(gzip.compress(NOISE)[:-400])
    assert secrets.find_secrets(broken) == ([], 1)
    assert secrets.redact_secrets(documents(spark, [f"see {broken} there"])).first()["text"] == "see [REDACTED] there"


def test_plain_findings_are_leftmost_and_do_not_overlap():
    text = 'token: "abc" api-key=x APIKEY="abcdef" AKIA1234 AKIA' + "A1" * 9 + " " + "0f" * 12 + " " + "0f" * 11
    assert [(k, text[a:b]) for k, a, b, _ in secrets.find_secrets(text)[0]] == [
        ("assign", 'APIKEY="abcdef'), ("access", "AKIA" + "A1" * 9), ("hex", "0f" * 12)]


def test_a_layer_over_the_limit_is_counted(spark):
    bomb = _b64(gzip.compress((SECRET + " " + "a " * 10_000).encode()))
    found, partly = secrets.find_secrets(bomb, max_unpacked=1000)
    assert partly == 1 and found[0][0] == "assign"


def test_findings_and_redaction_keep_all_rows(spark):
    docs = documents(spark, [None, "", "clean text", SECRET, SECRET, "x" * 200_000]).withColumnRenamed("source", "findings")
    rows = secrets.secret_findings(docs).collect()
    assert sorted(len(r["findings"]) for r in rows) == [0, 0, 0, 0, 1, 1]
    texts = [r["text"] for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert texts[:5] == [None, "", "clean text", "[REDACTED]", "[REDACTED]"] and len(texts[5]) == 200_000
    assert secrets.secret_findings(docs.limit(0)).count() == 0
