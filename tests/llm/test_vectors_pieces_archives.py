"""Vectors against all pairs, pieces and archives by exact round trips."""

import base64
import hashlib
import os
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from terralens.llm import embeddings, graph, pieces, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello  world\nabc", None, "", "  lead and trail  ", "x" * 5000, "▁ 梦想 😀 é\x00\t\r\n", "\n", "Hello  world\nabc"]


def test_linked_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    near = np.concatenate([base[i] + rng.normal(size=(12, 32)) * 0.12 for i in range(6)])
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:3], base[3:4] * 7]))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i + 100, v) for i, v in rows] + list(enumerate(odd))
    ids = [i for i, v in rows if v and len(v) == 32 and i >= 100]
    units = np.array([v for i, v in rows if i in set(ids)])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    want = {i: int(linked[k].sum()) for k, i in enumerate(ids)} | {i: 0 for i in range(6)} | {6: 1, 7: 1}
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + [(None, [1.0])], "vec_id long, embedding array<double>"), recall=0.99999).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == want
    reach = np.linalg.matrix_power((linked | np.eye(len(ids), dtype=bool)).astype(float), 32) > 0
    for k, i in enumerate(ids):
        assert got[i]["component_id"] == ids[int(reach[k].argmax())]
    assert got[7]["component_id"] == 6 and all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(none).count() == 0


def test_no_link_just_above_the_threshold_is_lost(spark):
    rng = np.random.default_rng(3)
    one, other = rng.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    two = 0.9501 * one + (1 - 0.9501 ** 2) ** 0.5 * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, two]))]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} == {(i, 1, i % 4000) for i in range(8000)}


def test_cosine_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    units = rng.normal(size=(400, 48))
    units /= np.linalg.norm(units, axis=1)[:, None]
    coder = embeddings.make_coder(48, 10_000, 0.95, 0.995)
    guess, error = embeddings.estimates(*embeddings.encode(coder, units), units, coder)
    off = (guess - units @ units.T)[~np.eye(400, dtype=bool)]
    assert abs(off.mean()) < 1e-3 and (np.abs(guess - units @ units.T) <= error[:, None])[~np.eye(400, dtype=bool)].all()


def test_repeated_rows_of_a_vector_count_once(spark):
    top = 2 ** 62
    near = [(top + i, [1.0, i / 100]) for i in range(12)] + [(3, [0.0, 1.0])]
    frame = spark.createDataFrame(near + near[:1] * 25, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in embeddings.near_duplicate_vectors(frame).collect()]
    assert Counter(got) == Counter({**{(i, 11, top, i == top): 1 for i, _ in near[:-1]}, (top, 11, top, True): 26, (3, 0, 3, True): 1})


def test_components_of_chains_hubs_and_self_links(spark):
    far = 2 ** 62
    links = [(far + i, far + i + 1) for i in range(20)] + [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4), (60, 59), (60, 59)]
    got = {r["id"]: r["component_id"] for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {far + i: far for i in range(21)} | {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 61)}


def test_sampled_pieces_decode_to_the_text_and_follow_the_seed(spark):
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, LOSSLESS string")
    got = [pieces.encode_samples(docs.repartition(n), MODEL, alpha=0.3, seed=5).collect() for n in (1, 5)]
    assert Counter(map(str, got[0])) == Counter(map(str, got[1]))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in got[0]:
        assert (r["lossless"], r["piece_ids"] is None) == ((None, True) if r["text"] is None else (True, False))
        if r["text"] and "▁" not in r["text"]:
            assert model.decode(r["piece_ids"]) == r["text"]
    back = pieces.decode_pieces(spark.createDataFrame(got[0], "doc_id long, text string, piece_ids array<int>, lossless boolean")
                                .withColumnRenamed("text", "was"), MODEL).collect()
    assert len(back) == len(TEXTS) and all(r["text"] == r["was"] for r in back)
    again = pieces.encode_samples(docs, MODEL, alpha=0.3, seed=6).filter("doc_id = 4").first()
    assert again["piece_ids"] != next(r for r in got[0] if r["doc_id"] == 4)["piece_ids"]
    assert pieces.encode_samples(docs.limit(0), MODEL).count() == 0


def test_encoding_needs_little_memory_for_many_different_words():
    class Model:
        with open(MODEL, "rb") as file:
            value = file.read()

    rng = np.random.default_rng(4)
    letters = rng.choice(list("abcdefghijklmnopqrst     "), (500, 4000))
    batch = pa.record_batch({"__seed": np.arange(500), "__null": np.zeros(500, bool), "__text": ["".join(x) for x in letters]})
    encode = pieces._sample(Model, 1.0, 0)
    next(encode(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    rows = sum(out.num_rows for out in encode(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 500 and peak < 160 << 20


def test_segmentations_are_drawn_by_their_weight():
    with open(MODEL, "rb") as file:
        vocabulary = pieces.Vocabulary(file.read(), 0.5)
    known = {vocabulary.bytes[a:a + n].tobytes(): w for a, n, w in zip(vocabulary.starts, vocabulary.sizes, vocabulary.weights)
             if n and w}

    def paths(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            for rest, weight in paths(text[end:]) if text[:end] in known else ():
                yield (text[:end], *rest), weight * known[text[:end]]

    want = dict(paths(b" there"))
    data = np.frombuffer(b" there", np.uint8)
    lattice = pieces.filter_forwards(data, np.array([0]), np.array([6]), vocabulary)
    n = 40_000
    drawn, cuts = pieces.draw(lattice, np.zeros(n, np.int64), pieces.mix(np.arange(n, dtype=np.uint64)))
    spelled = [vocabulary.bytes[vocabulary.starts[p]:vocabulary.starts[p] + vocabulary.sizes[p]].tobytes() for p in drawn]
    got = Counter(tuple(spelled[a:b]) for a, b in zip(cuts, cuts[1:]))
    assert all(abs(got[p] / n - w / sum(want.values())) < 0.01 for p, w in want.items())


def test_archives_return_what_was_written(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "\n", "x" * 3_000_000]
    pages = [(10 - i, None if i == 2 else f"http://a.example/{i}\r\nWARC-Type: fake", h) for i, h in enumerate(html)]
    frame = spark.createDataFrame(pages + [(None, "u", "lost")], "page_id long, url string, html string")
    warc.write_pages(frame, f"file://{folder}/all")
    rows = warc.read_archives(spark, f"file://{folder}/all").collect()
    files = sorted(os.listdir(f"{folder}/all"))
    assert files and all(f.endswith(".warc.gz") for f in files)
    with open(f"{folder}/all/{files[0]}", "rb") as file:  # the first member holds one whole record
        one = zlib.decompressobj(31)
        record = one.decompress(file.read())
    assert record.startswith(b"WARC/1.1") and record.endswith(b"\r\n\r\n") and one.eof
    with pytest.raises(FileExistsError):
        warc.write_pages(frame, f"file://{folder}/all")
    first = {}
    for i, _, h in sorted(pages):
        first.setdefault(h or "", i)
    assert len(rows) == len(pages)
    for r in rows:
        i = int(r["record_id"][len(warc.ID_PREFIX):-1])
        body = dict((p[0], p[2]) for p in pages)[i] or ""
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert r["payload_digest"] == f"sha1:{digest}" and r["payload_bytes"] == len(body.encode())
        original = first[body] == i
        assert r["record_type"] == ("response" if original else "revisit")
        assert r["payload"] == (body.encode() if original else None)
        assert r["refers_to"] == (None if original else f"{warc.ID_PREFIX}{first[body]}>")
    light = warc.read_archives(spark, f"file://{folder}/all", payload=False)
    assert {r["payload"] for r in light.collect()} == {None}
    revisits = light.filter("record_type = 'revisit'")
    assert revisits.count() == 3
    assert light.filter("record_type in ('response', 'x') and payload_bytes > 100").count() == 1
    warc.write_pages(frame, f"file://{folder}/large", min_revisit_bytes=100)
    assert warc.read_archives(spark, f"file://{folder}/large").filter("record_type = 'revisit'").count() == 1
    warc.write_pages(frame.limit(0), f"file://{folder}/none")
    assert warc.read_archives(spark, f"file://{folder}/none").count() == 0


def test_header_filters_are_taken_and_others_handed_back():
    reader = warc.WarcReader("file:///unused", payload=True)
    taken = [warc.EqualTo(("record_type",), "response"), warc.In(("target_uri",), ("a", "b"))]
    left = [warc.EqualTo(("payload_bytes",), 3)]
    assert list(reader.pushFilters(taken + left)) == left
    assert reader.wanted == [("record_type", frozenset({"response"})), ("target_uri", frozenset({"a", "b"}))]
