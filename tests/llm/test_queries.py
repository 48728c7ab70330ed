"""The corpus jobs over whole tables, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cohortlab.llm import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


def table(spark, source, name):
    return spark.read.parquet(f"{source}/{name}.parquet").collect()


def test_quality_scores_of_held_out_labels(spark, source):
    got = queries.quality_scores(spark, source)
    assert dict(got.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows, docs = got.collect(), table(spark, source, "documents")
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    quality = {r.doc_id: r.quality for r in table(spark, source, "labels")}
    judged = [r.predicted == quality[r.doc_id] for r in rows if r.held_out and quality.get(r.doc_id) in (0, 1)]
    assert judged and sum(judged) >= 0.9 * len(judged)


def test_shards_hold_every_document_once(spark, source):
    docs = Counter((d.doc_id, len((d.text or "").encode()) + 1) for d in table(spark, source, "documents"))
    slots = defaultdict(list)
    rows = queries.document_shards(spark, source).collect()
    for r in rows:
        slots[r.shard].append(r.slot)
    assert Counter((r.doc_id, r["size"]) for r in rows) == docs
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mixed_corpus_reads_documents_four_times_at_most(spark, source):
    words = {d.doc_id: len((d.text or "").split()) for d in table(spark, source, "documents")}
    rows = queries.mixed_corpus(spark, source).collect()
    times = Counter((r.doc_id, r.epoch) for r in rows)
    assert set(times.values()) <= {1, 2} and {r.epoch for r in rows} <= set(range(4))  # some ids come twice
    assert {r.doc_id for r in rows} <= words.keys()
    assert 0.5 * sum(words.values()) < sum(r.words or 0 for r in rows) <= 1.05 * sum(words.values())


def test_archived_pages_point_to_the_first_equal_payload(spark, source):
    pages = [(p.page_id, (p.html or "").encode()) for p in table(spark, source, "pages")]
    first: dict[bytes, int] = {}
    for i, body in pages:
        first[body] = min(i, first.get(body, i))
    want = Counter()
    for i, body in pages:
        again = len(body) >= 100 and first[body] != i
        want[(i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None)] += 1
    assert Counter(map(tuple, queries.archived_pages(spark, source).collect())) == want


def test_pipeline_from_end_to_end(spark, source):
    """A small corpus with null ids and texts, repeated rows and a column of its own."""
    folder = tempfile.mkdtemp(prefix="cohortlab-test-")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    extra = docs.where("text is not null").limit(3)
    docs = docs.unionByName(extra).unionByName(extra.selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:])).selectExpr("*", "'x' as key")
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(shards.columns)
    rows, texts = shards.collect(), {d.text for d in docs.select("text").collect()}
    assert rows and {r.text for r in rows} <= texts
    # What is kept is kept once for each pass, whatever number of copies there were.
    kept = Counter((r.text, r.epoch) for r in rows if r.doc_id is not None)
    assert set(kept.values()) == {1}
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()} - {None}
    assert leaks and not leaks & {r.doc_id for r in rows}
