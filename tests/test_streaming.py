"""Streaming jobs stopped and restarted from their checkpoint give the batch answer.

The landed tables are split into files in landing order (records of one run
land days apart); the stream first sees some files, stops, then resumes from
its checkpoint after the rest land.
"""

import json
import os
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from terralens.reference import reference_sql
from terralens.sources.tables import stream_table
from terralens.streaming import responses as sr
from tests.helpers import _norm, data_dir, duck_rows, spark_rows


def _split(table: str, order_col: str, parts: int, folder: str) -> list[str]:
    """Write the table as ``parts`` files in ``order_col`` order; return their paths."""
    t = pq.read_table(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def _stream(spark, folder, like):
    schema = spark.read.parquet(like).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def _expected(name):
    _, rows = duck_rows(reference_sql(name), data_dir("sf0.001"))
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_response_decode_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split("feed_responses", "fetched_at", 3, os.path.join(work, "all"))
    folder = os.path.join(work, "in")
    for upto in (1, 3):
        _staged(files, folder, upto)
        sr.stream_response_decode(_stream(spark, folder, files[0]), f"{work}/landed", f"{work}/target",
                                  f"{work}/ck").awaitTermination()

    def parsed(rows):
        return Counter(r[:-1] + (json.dumps(json.loads(r[-1], object_pairs_hook=list)),) for r in rows)

    got = parsed(spark_rows(sr.read_decoded(spark, f"{work}/target")))
    assert got == parsed(list(_expected("decode_feed_responses").elements()))


def test_single_file_table_streams(spark):
    df = stream_table(spark, data_dir("sf0.001"), "profile_feed")
    assert df.isStreaming
