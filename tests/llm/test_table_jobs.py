"""The jobs on whole tables, on small made-up tables with odd rows, and on workers that have no copy of the package."""

import base64
import hashlib
import os
import subprocess
import sys
import tempfile
import zlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from terralens.llm import jobs
from terralens.llm.staging import numbered_texts
from tests.helpers import data_dir

ROOT = Path(__file__).resolve().parents[2]
LINE = "a line that several documents have in common"
PLAIN = "Plain words in a sentence that goes on for a while, number {}.\nAnd a second line of the same kind, {} too."
TEXTS = [None, "", LINE, f"{LINE}\nown words here", "é " * 40, *[PLAIN.format(i, i * i) for i in range(30)],
         *["BUY!! NOW!! $$$ {}\n!!!".format(i) for i in range(30)], PLAIN.format(1, 1)]
BENCHMARK = "which of these seven words comes last"


@pytest.fixture(scope="module")
def folder(spark):
    """Tables of made-up texts; all but the first five documents are labelled by whether they shout."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [*TEXTS, f"{PLAIN.format(77, 78)}\n{BENCHMARK} of all"]
    docs = [(2 ** 62 + i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(d[0], int("!!" not in (d[1] or "")), 0) for d in docs[5:]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, BENCHMARK), (2, None)], "item_id long, text string"),
        "pages": ([(5, "u", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (9, "u", ""), (7, "u", "x")],
                  "page_id long, url string, html string"),
        "embeddings": ([(i, [float(i % 3), 1.0], i % 2) for i in range(9)], "vec_id long, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path, {d[0]: d[1] or "" for d in docs}


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_and_language_scores_mark_what_was_held_out(spark, folder):
    path, texts = folder
    quality, scores = by_id(jobs.quality_scores(spark, path)), by_id(jobs.language_model_scores(spark, path))
    assert quality.keys() == scores.keys() == texts.keys()
    trained = [[*t.encode().lower().split(), None] for i, t in texts.items() if fold(i, 10)]
    for i, text in texts.items():
        assert quality[i]["held_out"] == (fold(i, 3) == 1) and quality[i]["predicted"] == (quality[i]["score"] >= 0.5)
        assert scores[i]["held_out"] == (fold(i, 10) == 0) and scores[i]["n_tokens"] == len(text.split()) + 1
        assert scores[i]["train_tokens"] == sum(map(len, trained))
    assert all(quality[i]["predicted"] == ("!!" not in t) for i, t in list(texts.items())[5:])


def test_lines_shards_and_tokens_describe_every_document(spark, folder):
    path, texts = folder
    lines, shards, tokens = (by_id(f(spark, path)) for f in (jobs.shared_lines, jobs.balanced_shards, jobs.token_files))
    first = min(i for i, t in texts.items() if LINE in t)
    for i, text in texts.items():
        size = len(text.encode())
        assert (shards[i]["size"], shards[i]["text_crc32"], shards[i]["law"]) == (size + 16, zlib.crc32(text.encode()), "bytes")
        assert lines[i]["n_lines"] == text.count("\n") + 1 and tokens[i]["n_tokens"] >= 1
        if LINE in text:
            kept = text if i == first else text.replace(f"{LINE}\n", "").replace(LINE, "")
            assert lines[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert {r["shard"] for r in shards.values()} == set(range(40))


def test_archived_pages_describe_the_payloads_as_read(spark, folder):
    pages = {5: "<p>é</p>", 3: "<p>é</p>", 4: "", 9: "", 7: "x"}
    originals = {5: 3, 9: 4}
    assert {tuple(r) for r in jobs.archived_pages(spark, folder[0]).collect()} == {
        (i, len(p.encode()), base64.b32encode(hashlib.sha1(p.encode()).digest()).decode(),
         "revisit" if i in originals else "response", originals.get(i)) for i, p in pages.items()}


def test_pipeline_stages_keep_their_promises(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    odd = docs.unionByName(docs.filter("text IS NULL").limit(1))  # a repeated row
    good = corpus_pipeline.keep_good_quality(spark, odd, path)
    assert good.columns == docs.columns and not any("!!" in (r["text"] or "") for r in good.collect())
    lines = corpus_pipeline.drop_shared_lines(spark, odd, path)
    assert lines.columns == docs.columns and lines.count() == odd.count()
    assert all(r["n_chars"] == len(r["text"]) for r in lines.collect())
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, path)
    kept = Counter(r["text"] or "" for r in single.collect())
    assert kept[PLAIN.format(1, 1)] == 1 and kept[""] == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, odd, path)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, t in texts.items() if BENCHMARK not in t}
    encoded = corpus_pipeline.encode_pieces(spark, odd, path).collect()
    assert len(encoded) == odd.count() and {r["lossless"] for r in encoded} == {True, None}
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"


def test_source_report_accounts_for_every_document(spark, folder):
    path, texts = folder
    rows = sorted(corpus_pipeline.corpus_source_report(spark, path).collect(), key=lambda r: r["stage_no"])
    assert [r["stage"] for r in rows] == [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert rows[0]["kept"] + rows[0]["lost"] == len(texts) and rows[0]["lost"] >= 30
    assert rows[0]["kept_chars"] + rows[0]["lost_chars"] == sum(map(len, texts.values()))
    assert all(b["kept"] + b["lost"] == a["kept"] for a, b in zip(rows, rows[1:]))
    assert rows[1]["lost"] == 0 and rows[3]["lost"] == 1


def test_ids_must_be_whole_numbers(spark):
    with pytest.raises(TypeError, match="whole numbers"):
        numbered_texts(spark.createDataFrame([("a-1", "x")], "doc_id string, text string"), "doc_id", "text")


def test_workers_need_no_copy_of_the_package(tmp_path):
    script = f"""
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", "{tmp_path}/checkpoints").config("spark.sql.warehouse.dir", "{tmp_path}/warehouse").getOrCreate())
sys.path.insert(0, {str(ROOT)!r})  # for this process only
import corpus_pipeline
from terralens.llm import jobs
names = [n for n, f in vars(jobs).items() if callable(f) and f.__module__ == jobs.__name__ and f.__code__.co_varnames[:2] == ("spark", "data_dir")]
for job in [*(getattr(jobs, n) for n in names), corpus_pipeline.run]:
    print(job.__name__, job(spark, {data_dir("sf0.001")!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    assert len(done.stdout.split("\n")) > 11
