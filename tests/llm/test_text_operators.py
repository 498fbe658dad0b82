"""Text operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from terralens.llm import decontaminate, lines, ngrams, passages, quality, sharding, simhash

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, N_LINES string, removed int, key string"
ODD_TEXTS = [None, "", " \n\t", "\n\n", "One", "Ünïcödé wörds ünd more", "a b c d e f g"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def corpus(seed=1, n=60):
    """Random texts, some sharing lines, exact copies and near copies, and odd rows."""
    rng = random.Random(seed)
    shared = [sentence(rng, 8) for _ in range(4)]
    texts = ["\n".join(rng.choice([sentence(rng, 9), sentence(rng, 2), rng.choice(shared), "  " + shared[0].upper()])
                       for _ in range(rng.randint(1, 9))) for _ in range(n)]
    texts += texts[:5] + [t.replace("w1", "v1", 1) for t in texts[5:15]] + ODD_TEXTS
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)


def strip(line):
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()


def test_shared_lines_stay_in_their_first_document_only(spark):
    rows = corpus()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[strip(line)].add(i)
    got = {r["doc_id"]: r for r in lines.deduplicate_lines(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(strip(x)) < 10 or min(holders[strip(x)]) == i]
        assert got[i]["text"] == "\n".join(kept)
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(all_lines), len(all_lines) - len(kept))
        assert got[i]["key"] is None


def test_line_dedup_of_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a long shared line"), (1, "a long shared line"), (2, "a long shared line"), (None, "a long shared line")]
    got = lines.deduplicate_lines(frame(spark, rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(
        {(1, "a long shared line"): 2, (2, ""): 1, (None, "a long shared line"): 1})
    assert lines.deduplicate_lines(frame(spark, rows).limit(0)).count() == 0


def fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member of each node's component, by flooding."""
    out = {}
    for start in sorted(nodes):
        queue = [start] if start not in out else []
        while queue:
            node = queue.pop()
            if node not in out:
                out[node] = start
                queue += [x for x in nodes if x not in out and linked(node, x)]
    return out


def test_fingerprints_and_their_groups(spark):
    rows = corpus(n=40)
    prints = {i: fingerprint(t) for i, t in rows}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(frame(spark, rows)).withColumn(
        "fingerprint", simhash.fingerprint_hex(simhash.F.col("fingerprint"))).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash.near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_linked_fingerprints_match_all_pairs_for_every_distance_and_bucket_limit(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(25)})
    classes = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)],
                                    "fingerprint long, first_id long").cache()
    for distance, limit, depth in ((0, 256, None), (1, 256, None), (2, 2, None), (3, 2, None), (3, 256, 3), (4, 2, 3), (4, 256, None),
                                   (4, 256, 3), (7, 256, None), (7, 256, 3)):
        pairs = {tuple(sorted(r)) for r in simhash.linked_classes(classes, distance, limit, depth).collect()}
        real = {(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= distance}
        real = {tuple(sorted(p)) for p in real}
        assert pairs <= real
        if limit == 256:
            assert pairs == real
        by_pair = groups(range(len(values)), lambda a, b: tuple(sorted((a, b))) in pairs)
        assert by_pair == groups(range(len(values)), lambda a, b: tuple(sorted((a, b))) in real)


def test_keys_looked_up_are_never_broadcast(spark, capsys):
    """A fingerprint has dozens of keys, far more rows than Spark expects; a broadcast would gather them in the driver."""
    classes = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("first_id"))
    simhash.linked_classes(classes, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "SortMergeJoin [spot" in plan
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]


def test_keys_of_fingerprints_grow_with_the_table():
    assert [simhash.key_length(n, 4) for n in (0, 10 ** 8, 10 ** 10, 10 ** 12)] == [2, 2, 3, 3]
    assert simhash.key_length(10 ** 15, 0) == 2


def test_repeated_passages_are_cut_at_their_offsets(spark):
    rng = random.Random(5)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 30)} {passage if i in (3, 7, 8) else ''} {sentence(rng, 20)}\n{sentence(rng, 9)}")
            for i in range(12)]
    rows += [(20 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert set(got) == {7, 8}
    for i, r in got.items():
        text, left, at = dict(rows)[i], "", 0
        for span in r["removed"]:
            assert text[span["begin"]:span["end"]] in passage
            left, at = left + text[at:span["begin"]], span["end"]
            assert span["end"] - span["begin"] > 0.6 * len(passage)
        assert left + text[at:] == r["text"]
    assert passages.remove_repeated_passages(frame(spark, []).limit(0)).count() == 0


def test_a_short_line_stays_in_its_first_document_only(spark):
    rows = [(1, "one two\nleft"), (2, "right\nOne  two"), (3, "one two three")]
    got = passages.remove_repeated_passages(frame(spark, rows)).collect()
    assert [(r["doc_id"], r["text"]) for r in got] == [(2, "right\n")]


def test_all_repeated_passages_and_lines_go_to_the_word(spark):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (3, 12, 24, 25, 25, 26, 28, 30, 35, 40)]
    rows = []
    for i in range(80):
        one, two = rng.choice(shared), rng.choice(shared)
        rows.append((i, f"{sentence(rng, 9)}\n{one}\n{sentence(rng, 7)} {two} {sentence(rng, 6)}"))
    rows += [(90, " ".join(["same"] * 60)), (91, rows[0][1].replace("\n", " "))]
    seen, want = {}, {}
    for i, text in rows:
        lines_of, words, gone = [x.split() for x in text.split("\n")], text.split(), set()
        stretches = [(at, tuple(words[at:at + 25])) for at in range(len(words) - 24)]
        stretches += [(sum(map(len, lines_of[:k])), tuple(x)) for k, x in enumerate(lines_of) if len(x) < 25]
        for at, stretch in stretches:
            doc, place = seen.setdefault(stretch, (i, at))
            if doc < i or at >= place + len(stretch):
                gone.update(range(at, at + len(stretch)))
        if gone:
            want[i] = [w for k, w in enumerate(words) if k not in gone]
    got = {r["doc_id"]: r["text"].split() for r in passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == want and len(want[90]) == 25 and not want[91]


def test_a_passage_repeated_inside_one_document_stays_once(spark):
    passage = sentence(random.Random(6), 50)
    row = passages.remove_repeated_passages(frame(spark, [(1, f"ä {passage}\n{passage}\nend")])).first()
    assert row["text"].startswith(f"ä {passage}\n") and len(row["text"]) < 1.4 * len(passage)


def test_benchmark_items_match_brute_force(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, rng.randint(8, 40))) for i in range(12)] + [(50, "too short"), (51, None), (52, items_text()),
                                                                              (53, "W7"), (54, " \n"), (55, "v1 v2 v3 v4")]
    rows = [(98, "some TOO short text"), (99, "v0 v1 v2 V3\nv4 v5 too"), (97, "v1 v2 v3 v5 v4")]
    for i in range(60):
        item = rng.choice(items[:12])[1].split()
        if i % 3 == 0:
            item[rng.randrange(len(item))] = "changed"
        rows.append((i, f"{sentence(rng, 20)} {' '.join(item) if i % 2 else ''} {sentence(rng, 15)}"))
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]

    def grams(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    want = {}
    for i, text in rows:
        words = (text or "").lower().split()
        for item, own in items:
            own = (own or "").lower().split()
            best = max(((grams(words[at:at + len(own)]), -at) for at in range(len(words) - len(own) + 1)),
                       key=lambda g: ((g[0] & grams(own)).total(), g[1]), default=(Counter(), 0)) if own else None
            if best and (best[0] & grams(own)).total() / max(1, (best[0] | grams(own)).total()) >= 0.8:
                want[i, item] = -best[1]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (32 << 20, 700):
        got = decontaminate.find_benchmark_items(frame(spark, rows), benchmark, max_index_bytes=limit).collect()
        assert {(r["doc_id"], r["item_id"]): r["first_word"] for r in got} == want
        clean = decontaminate.drop_contaminated(frame(spark, rows), benchmark, max_index_bytes=limit).collect()
        assert {r["doc_id"] for r in clean} == {i for i, _ in rows} - {i for i, _ in want}
    assert len(want) > 15
    assert decontaminate.find_benchmark_items(frame(spark, rows), benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_items(frame(spark, []).limit(0), benchmark).count() == 0


def items_text():
    return "same same same same same same same same"


def test_shards_are_gapless_balanced_and_keep_equal_texts_together(spark):
    rows = corpus(n=300)
    docs = frame(spark, rows + [(None, "no id"), (5, "again"), (5, "again")])
    got = sharding.shard_documents(docs.repartition(7), shards=6).collect()
    assert len(got) == len(rows) + 3
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in got:
        by_shard[r["shard"]].append(r)
        if r["doc_id"] is not None and r["doc_id"] != 5:
            by_text[dict(rows)[r["doc_id"]] or ""].add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert sum(sizes) == sum(len((r["text"] or "").encode()) + 16 for r in docs.collect())
    assert max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_differencing_follows_the_textbook_case_and_merges_levels(spark, monkeypatch):
    places, sums = sharding.differencing(np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]]))
    assert sorted(sums.tolist()) == [14, 16]
    assert [sum(v for v, p in zip((8, 7, 6, 5, 4), places[:, 0]) if p == part) for part in (0, 1)] == sums.tolist()
    monkeypatch.setattr(sharding, "MERGE_CHUNKS", 3)
    rows = [(i, "x" * (i % 97)) for i in range(500)]
    got = sharding.shard_documents(frame(spark, rows).repartition(20), shards=4).collect()
    assert len(got) == 500 and {r["shard"] for r in got} == {0, 1, 2, 3}


def test_language_model_counts_are_exact_and_pairs_help(spark):
    rng = random.Random(9)
    chain = {w: rng.sample(WORDS, 2) for w in WORDS}

    def text():
        words = [rng.choice(WORDS)]
        while len(words) < 60:
            words.append(rng.choice(chain[words[-1]]))
        return " ".join(words)

    rows = [(i, text()) for i in range(300)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    training = frame(spark, rows[:250])
    counts = Counter(w for _, t in rows[:250] for w in [*t.lower().split(), "</s>"])
    total = sum(counts.values())
    for frequent in (1 << 20, 100):
        got = {r["doc_id"]: r for r in ngrams.score_texts(frame(spark, rows), training, max_frequent=frequent).collect()}
        for i, t in rows:
            tokens = [*(w.decode() for w in (t or "").encode().lower().split()), "</s>"]
            want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
            assert got[i]["train_tokens"] == total and abs(got[i]["base_score"] - want) < 1e-6
        held = [got[i] for i in range(250, 300)]
        assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    assert ngrams.score_texts(frame(spark, rows[:3]), training.limit(0)).count() == 3
    assert ngrams.score_texts(frame(spark, []).limit(0), training).count() == 0


def test_pairs_seen_once_in_training_raise_the_score(spark):
    rows = [(0, " ".join(WORDS[:60])), (1, " ".join(reversed(WORDS[:60])))]
    got = {r["doc_id"]: r for r in ngrams.score_texts(frame(spark, rows), frame(spark, rows[:1])).collect()}
    assert abs(got[0]["base_score"] - got[1]["base_score"]) < 1e-6
    assert abs(got[0]["score"] - 61 * np.log10(0.3 + 0.7 * 1.1 / (61 + 0.1 * 62))) < 1e-6
    assert got[1]["score"] < 2 * got[0]["score"]


def test_scores_multiply_next_token_probabilities_that_add_up_to_one(spark):
    # Counts up to three are stored exactly.
    training = [[WORDS[i], WORDS[(i * 7) % 20], WORDS[i % 3 + 30]] for i in range(3)]
    tokens = Counter(w for words in training for w in [*words, "</s>"])
    pairs = Counter(p for words in training for p in zip(["</s>", *words], [*words, "</s>"]))
    total = sum(tokens.values())

    def probability(before, token):
        alone = (tokens[token] + 0.1) / (total + 0.1 * (len(tokens) + 1))
        return 0.3 * pairs[before, token] / tokens[before] + 0.7 * alone if tokens[before] else alone

    for before in [*tokens, "unheard"]:
        assert abs(sum(probability(before, t) for t in [*tokens, "any other"]) - 1) < 1e-9
    texts = [" ".join(words) for words in training] + ["unheard w0 w0 unheard unheard w30", "w30 w0", "", "unheard"]
    got = ngrams.score_texts(frame(spark, list(enumerate(texts))), frame(spark, list(enumerate(texts[:3])))).collect()
    for r in got:
        words = texts[r["doc_id"]].split()
        want = sum(np.log10(probability(*p)) for p in zip(["</s>", *words], [*words, "</s>"]))
        assert abs(r["score"] - want) < 1e-6, words


def test_stored_counts_are_near_the_real_ones(spark):
    n = (np.arange(1, 4001) ** 2 % 977 + 1).astype(np.int64)
    hashes = ngrams.mix(np.arange(4000, dtype=np.uint64))
    rows = spark.createDataFrame([(int(h), int(c)) for h, c in zip(hashes.view(np.int64), n)], "hash long, n long")
    table, = ngrams.count_filters(rows, 1.5, 1 << 20)
    stored = ngrams.expected_counts(table)[ngrams.stored_levels(table, hashes)]
    assert ((stored >= n / 1.6) | (n < 3)).all() and np.median(stored / n) < 1.3
    assert (ngrams.stored_levels(table, ngrams.mix(hashes)) > 0).mean() < 0.1


def test_scores_do_not_depend_on_the_slices_of_the_filter(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SEGMENT_BITS", 1 << 10)
    # Workers must see the smaller segments too.
    cloudpickle.register_pickle_by_value(ngrams)
    try:
        rng = random.Random(4)
        rows = [(i, sentence(rng, 80)) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
        docs = frame(spark, rows)
        whole = sorted(ngrams.score_texts(docs, docs).collect())
        slices = list(ngrams.count_filters(spark.createDataFrame([(i * 977, 3) for i in range(900)], "hash long, n long"),
                                           1.5, 256))
        assert len(slices) > 3 and slices[-1].end == slices[-1].segments
        assert sorted(ngrams.score_texts(docs, docs, max_filter_bytes=256).collect()) == whole
    finally:
        cloudpickle.unregister_pickle_by_value(ngrams)


def test_a_task_holds_a_small_slice_of_a_large_filter(spark, monkeypatch):
    large = ngrams.CountFilter(np.zeros(0, np.uint8), 1.5, 5, 0, 5000)
    sizes = []
    monkeypatch.setattr(ngrams, "_layout", lambda counts, base: large)
    monkeypatch.setattr(ngrams, "_with_levels", lambda rows, counts, table, size: sizes.append(size) or rows)
    docs = frame(spark, [(1, "a b c")])
    assert ngrams.score_texts(docs, docs).count() == 1
    assert len(sizes) == 1 and sizes[0] * ngrams.SEGMENT_BITS // 8 <= 4 << 20


def test_quality_model_learns_lines_and_scores_odd_texts(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(400):
        # Made-up junk: shouted words with marks.
        good = i % 4 != 0
        text = "\n".join(sentence(rng, 12) + "." for _ in range(rng.randint(1, 6)))
        rows.append((i, text if good else sentence(rng, 5) + "\n" + text.upper().replace(" ", "!! ")))
        labels.append((i, int(good)))
    docs = frame(spark, rows)
    model = quality.fit_quality(docs, spark.createDataFrame(labels[:300] + [(2, None)], "doc_id long, quality int"))
    got = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, label in labels[300:]]) > 0.95
    odd = quality.score_quality(frame(spark, [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "x")]), model).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and all(0 <= r["quality_score"] <= 1 for r in odd)
    nothing = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["quality_score"] for r in quality.score_quality(docs.limit(5), nothing).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_quality_model_learns_from_long_documents(spark):
    # Made-up junk: shouted words.
    rows = [(i, "\n".join(["some plain words.", "SHOUTED WORDS!!"][i % 2] for _ in range(150 + 1000 * (i == 3)))) for i in range(8)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(8)], "doc_id long, quality int")
    scores = quality.score_quality(frame(spark, rows), quality.fit_quality(frame(spark, rows), labels)).collect()
    assert all((r["quality_score"] > 0.9) == (r["doc_id"] % 2 == 0) for r in scores)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    gain, transition = rng.normal(size=9), rng.normal(size=(2, 2))
    firsts = np.array([0, 4, 5, 9])
    marginal, pairs, total = quality.forward_backward(gain, transition, quality._chains(firsts))
    want, logs = np.zeros(9), 0.0
    for a, b in zip(firsts, firsts[1:]):
        scores = {}
        for path in np.ndindex(*[2] * (b - a)):
            scores[path] = np.exp(gain[a:b] @ path + sum(transition[x, y] for x, y in zip(path, path[1:])))
        logs += np.log(sum(scores.values()))
        want[a:b] = sum(np.array(p) * s for p, s in scores.items()) / sum(scores.values())
    assert np.allclose(marginal, want) and np.isclose(total, logs) and np.isclose(pairs.sum(), 6)


def test_digest_of_kept_lines_is_of_utf8(spark):
    got = lines.deduplicate_lines(frame(spark, [(1, "é")])).select(lines.F.sha2(lines.F.col("text").cast("binary"), 256)).first()[0]
    assert got == hashlib.sha256("é".encode()).hexdigest()


def test_blocks_split_batches_without_changing_words():
    from terralens.llm.blocks import text_blocks, words_of

    texts = ["A b", "", " c  ", "dé\nf", "a B"]
    batch = pa.record_batch({"text": texts}).slice(0)
    for size in (1, 5, 1000):
        hashes = []
        for block in text_blocks(iter([batch.slice(1), batch.slice(0, 1)]), size=size):
            words = words_of(block)
            hashes += [tuple(words.hashes[a:b].tolist()) for a, b in zip(words.offsets, words.offsets[1:])]
        assert [len(h) for h in hashes] == [0, 1, 2, 2, 2] and hashes[3] == hashes[4]


def test_anchors_do_not_depend_on_the_documents_beside_a_text():
    from terralens.llm.blocks import text_blocks, words_of

    rng = random.Random(13)
    texts = [sentence(rng, 40) for _ in range(6)]
    alone = [words_of(next(text_blocks(iter([pa.record_batch({"text": [t]})])))) for t in texts]
    words = words_of(next(text_blocks(iter([pa.record_batch({"text": texts})]))))
    for column, found in enumerate(passages.anchors_of(words, 25)[:2]):
        own = [passages.anchors_of(w, 25)[column] + at for w, at in zip(alone, words.offsets)]
        assert len(found) == 6 * 16 and np.concatenate(own).tolist() == found.tolist()
