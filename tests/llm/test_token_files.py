"""Token id files against plain encoding of whole texts, and exact round trips."""

import io
import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from terralens.llm import tokenfiles

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts):
    model = Tokenizer.from_file(MODEL)
    return [[*model.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def odd_texts():
    """Made-up strings of letters, marks and white space of all kinds, plus the usual odd ones."""
    rng = random.Random(4)
    alphabet = list("ab1'!é梦 \n\t\r") + [" ", " ", "　", "\x1c", "\x85", "​", "  ", " \n", "'s", "😀"]
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(400)]
    return [None, "", " ", "\n\n", "x" * 70_000, *mixed, "word " * 30_000, "  ends with space  "]


@pytest.mark.parametrize("block, clashes", [(1 << 20, False), (11, False), (300, True)])
def test_stretches_encode_like_whole_texts(monkeypatch, block, clashes):
    monkeypatch.setattr(tokenfiles, "KEPT_IDS", 1000)
    monkeypatch.setattr(tokenfiles, "BLOCK_BYTES", block)
    if clashes:
        monkeypatch.setattr(tokenfiles, "PLAIN", np.arange(256, dtype=np.uint8) // 2)
    with open(MODEL, encoding="utf-8") as file:
        encoder = tokenfiles.Encoder(file.read(), 0)
    texts = [(t or "").encode()[:90_000] for t in odd_texts()]
    for at in range(0, len(texts), 50):
        part = texts[at:at + 50]
        ids, lengths = encoder.encode(np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)]))
        want = plain_ids([t.decode() for t in part])
        assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]


@pytest.mark.parametrize("bits", [False, True])
def test_any_stretch_of_a_file_can_be_read(monkeypatch, bits):
    monkeypatch.setattr(tokenfiles, "BLOCK", 100)
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1234, dtype=np.uint32)
    stream = io.BytesIO()
    writer = tokenfiles.TokenFileWriter(stream, bits)
    writer.append(np.array([5, -6]), np.array([1000, 0]), ids[:1000])
    writer.append(np.array([7]), np.array([234]), ids[1000:])
    assert writer.close() == 3
    file = tokenfiles.TokenFile(stream)
    assert (file.doc_ids.tolist(), file.lengths.tolist(), file.ids) == ([5, -6, 7], [1000, 0, 234], 1234)
    for first, count in [(0, 1234), (0, 0), (99, 1), (99, 2), (100, 100), (1190, 500), (350, 333)]:
        assert file.read(first, count).tolist() == ids[first:first + count].tolist()
    stream.truncate(stream.seek(0, 2) - 3)
    with pytest.raises(ValueError, match="not a complete file"):
        tokenfiles.TokenFile(stream)


def test_documents_come_back_in_order_from_their_files(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "READ_IDS", 3000)
    rows = [(2 ** 62 - 3 * i, t, "x") for i, t in enumerate(odd_texts())]
    rows += [(1, "again", "x"), (1, "again", "y"), (None, "lost", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, START string")
    path = f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/ids"
    tokenfiles.write_token_files(docs.repartition(7), path, MODEL)
    got = sorted(tokenfiles.read_token_files(spark, path).collect())
    expected = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    at = 0
    for r, (doc_id, _, _), ids in zip(got, expected, plain_ids([t for _, t, _ in expected]), strict=True):
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, at, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        at += len(ids)
    tokenfiles.write_token_files(docs.limit(0), f"{path}-none", MODEL)
    assert tokenfiles.read_token_files(spark, f"{path}-none").count() == 0
