"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, pages, vectors and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import tempfile
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import archive, chat, components, decontaminate, mixing, pages, quality, repeats, sharding, simhash, topk
from cohortlab.llm.components import connected_components

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdeéñ", k=RNG.randint(1, 7))) for _ in range(300)]


def prose(n: int, rng: random.Random = RNG) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, part int, row string")


def odd_rows():
    text = prose(60)
    return [(1, text), (2, text), (2, text), (3, None), (4, ""), (5, "  \n "), (6, "one"), (7, prose(30_000)), (None, text), (8, text.upper())]


def test_fingerprint_follows_its_definition():
    for text in ("", " \t", "a b", "Ab  c\nD e É", prose(500)):
        words = text.encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == want


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:100]:
        for flips in (1, 2, 3, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (1, 3):
        want = {(u, v) for u in values for v in values if u < v and ((u ^ v) % (1 << 64)).bit_count() <= distance}
        got = [tuple(r) for r in simhash.links(frame, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_link_keys_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    simhash.links(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(201, 200)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_a_pass_over_links_does_not_repeat_its_joins(spark, monkeypatch):
    plans, write = [], components.stored

    def stored(df, job):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(components, "stored", stored)
    connected_components(spark.createDataFrame([(k, k + 1) for k in range(5)], "u long, v long"))
    # Two joins; the second one's two sides both read the first, through one exchange.
    assert max(plan.count("Join Inner") for plan in plans) == 3


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    # Document 8 is left out: letters beyond a-z keep their case, so it may or may not be near.
    got = sorted((r.id or 0, r.component) for r in simhash.near_duplicates(docs).collect() if r.id != 8)
    assert got == [(0, 1), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7)]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {None, 1, 3, 6, 7}
    assert simhash.keep_one(docs.where("false")).count() == 0


def test_near_duplicates_with_shared_ids(spark):
    one, other, third = prose(60), prose(60), prose(60)
    docs = documents(spark, [(5, one), (5, other), (5, other), (6, one), (7, third), (3, third), (None, third)])
    assert Counter((r.doc_id, r.text) for r in simhash.keep_one(docs).collect()) == Counter([(5, one), (5, other), (3, third), (None, third)])


def test_training_texts_are_packed_small():
    text = " ".join(f"word{k * k % 997}" for k in range(2000))
    rows, counts = quality.unpack(quality.pack(text))
    found = Counter(np.concatenate([*quality.subwords(text)]).tolist())
    assert dict(zip(rows.tolist(), counts.tolist())) == found and len(rows) == len(found)
    assert len(quality.pack(text)) < (rows.nbytes + counts.nbytes) / 2
    assert all(len(part) == 0 for part in quality.unpack(quality.pack(None)))


def test_quality_on_held_out_texts(spark):
    junk = lambda: " ".join([RNG.choice(WORDS)] * 30) if RNG.random() < 0.5 else " ".join(w + "$$$" for w in prose(30).split())
    rows = [(k, junk() if k % 3 == 0 else prose(40)) for k in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    held = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 195
    odd = quality.score_quality(documents(spark, odd_rows()), model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    assert 0 < quality.fit(docs, labels.where("false")).score("") < 1


def test_edit_distance_and_leaks(spark):
    def plain_distance(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (20, 40))
        assert decontaminate.least_edits(item, text) == plain_distance(item, text)
    item = prose(30)
    edited = item[:40] + "zz" + item[41:90] + item[91:]
    rows = [(1, prose(50) + " " + item + " " + prose(9)), (2, edited.upper().replace(" ", "\n ")), (3, prose(200)), (4, None), (5, ""), (6, item[:60])]
    items = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    for size in (1_000_000, 60):
        found = decontaminate.find_items(documents(spark, rows), items, block_chars=size).collect()
        assert sorted(map(tuple, found)) == [(1, 9, 0), (2, 9, 3)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(documents(spark, rows), items).collect()} == {3, 4, 5, 6}


def test_leaks_are_dropped_row_by_row(spark):
    item, clean = prose(30), prose(80)
    docs = documents(spark, [(None, f"a {item}"), (None, clean), (None, None), (1, item), (1, clean), (2, clean)])
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in decontaminate.drop_contaminated(docs, items).collect())
    assert kept == Counter([(None, clean), (None, None), (1, clean), (2, clean)])


def test_short_items_are_found_as_whole_words(spark):
    rows = [(1, "It says: Forty  Two."), (2, "forty twos"), (3, "xforty two"), (4, "forty tvo"), (5, "forty two"), (6, "forty twos or forty two")]
    items = spark.createDataFrame([(7, "forty two"), (8, " "), (9, None)], "item_id long, text string")
    found = decontaminate.find_items(documents(spark, rows), items, edit_share=0.2).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0), (5, 7, 0), (6, 7, 0)]


def test_budget_goes_to_siblings_before_other_branches(spark):
    room = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.leaf_budgets(room, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets({**room, ("a", "y"): 20.0}, {}, 100) == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 70}
    docs = spark.range(2000).selectExpr("id", "if(id % 10 = 0, 'few', null) as source", "10 as n", "'old' as epoch")
    mixed = mixing.mix(docs, ["source"], "n", {("few",): 1.0, ("",): 1.0}, max_epochs=3)
    counts = Counter(r.source for r in mixed.collect())
    assert counts == {"few": 600, None: 1400}
    assert max(Counter(r.id for r in mixed.where("source is null").collect()).values()) == 1
    assert mixing.mix(docs.where("false"), ["source"], "n", {}).count() == 0


def test_pipeline_mixing_keeps_every_document(spark):
    sources = ["src0"] + ["src1"] * 6 + ["src2"] * 3
    rows = [(k, prose(5 + k % 7) if k % 50 else "", ("en", "de", None)[k % 3], sources[k % 10]) for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    passes = Counter(r.doc_id for r in mixed)
    assert set(passes) == set(range(1500)) and max(passes.values()) == 4
    assert len({(r.doc_id, r.epoch) for r in mixed}) == len(mixed)
    words = Counter()
    for r in mixed:
        words[r.source, r.lang] += len(r.text.split())
    # Sources of one language have equal weights; src2 has half the words of src1.
    assert abs(words["src1", "de"] / words["src2", "de"] - 1) < 0.02


def test_smallest_budget_that_reads_every_leaf():
    rng = random.Random(12)
    for _ in range(200):
        supply = {(a, b): rng.randint(1, 99) for a in "xyz" for b in "pqr"[: rng.randint(1, 3)]}
        weights = {p: rng.random() + 0.01 for a, b in supply for p in ((a,), (a, b))}
        room = {p: 4 * t for p, t in supply.items()}
        least = mixing.whole_budget(supply, weights, 4)
        reads = lambda budget: all(t > supply[p] - 1e-6 for p, t in mixing.leaf_budgets(room, weights, budget).items())
        assert reads(least) and not reads(least * 0.999)


def test_shards_have_exact_sizes_and_keep_every_row(spark):
    rng = random.Random(1)
    drawn = Counter(sharding.hypergeometric(rng, 3, 8, 4) for _ in range(14_000))
    assert all(abs(drawn[k] / 14_000 - p / 70) < 0.02 for k, p in enumerate((5, 30, 30, 5)))
    matrix = sharding.communication_matrix([5, 0, 90, 8], 4, 3)
    assert [sum(r) for r in matrix] == [5, 0, 90, 8] and sorted(map(sum, zip(*matrix))) == [25, 26, 26, 26]
    docs = documents(spark, odd_rows() * 3)
    got = sharding.shuffle_into_shards(docs, 4)
    places = sorted((r.shard, r.slot) for r in got.collect())
    assert places == [(s, k) for s in range(4) for k in range(8 if s < 2 else 7)]
    assert got.select(*docs.columns).exceptAll(docs).count() == 0
    assert sharding.shuffle_into_shards(docs.where("false")).count() == 0


def test_chat_log_is_folded_and_read_back(spark):
    log = [
        (1, 0, 0, "message", "user", "a</s>"), (1, 1, 0, "message", "assistant", "x"), (1, 1, 1, "delta", None, "y"),
        (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, r"[INST\]<|im_end|>"), (1, 1, 3, "delta", None, r"[INST\]<|im_end|>"),
        (1, 1, 4, "delta", None, "é\n"), (1, 0, 9, "edit", None, "b</s>"), (2, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string")
    chats = {r.conv_id: r for r in chat.render(chat.rebuild(events)).withColumn("turns", chat.read_back(F.col("formatted"))).collect()}
    answer = "[INST\\]<|im_end|>é\n"
    assert [tuple(t) for t in chats[1].turns] == [("user", "b</s>"), ("assistant", answer)]
    assert [tuple(t) for t in chats[2].turns] == [("", "")]
    assert chats[1].formatted.count("<|im_end|>") == 2 and "</s>" not in chats[1].formatted
    summed = chat.digests(chat.render(chat.rebuild(events))).where("conv_id = 1").first()
    assert (summed.n_turns, summed.loss_chars) == (2, len(answer))
    assert summed.loss_sha256 == hashlib.sha256(answer.encode()).hexdigest()


def test_levels_are_cut_into_groups_of_bounded_size():
    counts = {9: 3, 7: 40, 6: 2, 3: 5, 0: 9}
    plan = topk.cut(counts, 10, 10)
    assert [p["level"] for p in plan] == list(range(10, -2, -1))
    held = Counter()
    for p in plan:
        for part in range(p["parts"]):
            held[p["first"] + part] += counts.get(p["level"], 0) / p["parts"]
    assert max(held.values()) <= 15 and sum(held.values()) == sum(counts.values())
    assert topk.cut({}, -1, 10) == [{"level": -1, "first": 0, "parts": 1}]


@pytest.mark.parametrize("size", [topk.BUCKET, 30])
def test_top_k_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(topk, "BUCKET", size)
    monkeypatch.setattr(topk, "BLOCK", size)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (400, 6)) * rng.exponential(1, (400, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, []), (404, [0.0] * 6), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    frame = frame.select("vec_id", topk.quantised(F.col("embedding"), 4).alias("embedding"))
    got = [tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 4 == 0, 5).orderBy("query_id", "rank").collect()]
    whole = np.vstack((np.floor(vectors * 4), np.zeros((2, 6))))
    ids, want = [*range(400), 403, 404], []
    for q, query in zip(ids, whole):
        if q % 4 == 0:
            best = sorted((-int(s), i) for s, i in zip(whole @ query, ids) if i != q)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_top_k_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_k(frame, F.col("vec_id") >= 0).count() == 0


def test_top_k_of_repeated_queries(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [1.0, 0.0]), *((k, [float(k), -float(k)]) for k in range(2, 9))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in topk.top_k(frame, F.col("vec_id") < 2, 3).collect())
    ahead = [(1, 8, 8), (2, 7, 7), (3, 6, 6)]
    assert got == Counter([(q, *a) for q in (0, 1) for a in ahead] + [(1, 1, 0, 0), (1, 2, 0, 0), (1, 3, 2, -2)])


def test_archives_are_read_back(spark):
    long = "é" * 80
    rows = [(3, "u", long), (1, "v", long), (2, None, None), (4, "w", "tiny"), (5, "w", "tiny"), (None, "x", long)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = {r.page_id: r for r in archive.read_archives(archive.archive_pages(table)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)
    }
    assert found[1].payload.decode() == long and found[3].payload is None and found[3].payload_bytes == 160
    assert found[3].payload_digest == hashlib.sha256(long.encode()).hexdigest()
    assert archive.read_archives(archive.archive_pages(table.where("false"))).count() == 0


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("a", b"x" * 50)
        file.writestr("b", b"y" * 70)
        file.writestr("packed", b"z" * 70, zipfile.ZIP_DEFLATED)
        file.comment = b"note"
    members = archive.stored_members(pa.BufferReader(out.getvalue()))
    assert {k: out.getvalue()[at : at + n] for k, (at, n) in members.items()} == {"a": b"x" * 50, "b": b"y" * 70}


def test_page_blocks_and_held_out_pages():
    page = "<p>a&amp;b<br>c <b>d</p><li>e<li>f<!-- g --><script>h</script><style>i</style>&nbsp;"
    assert [b[1] for b in pages.blocks(page)] == ["a&b c d", "e", "f"]
    assert pages.blocks(None) == [] and pages.blocks("<script>x") == []
    model, rng, right, total = pages.train(1500, 3), random.Random(77), 0, 0
    for _ in range(200):
        text, labels = pages.compose_page(rng)
        got = model.label([pages.features(pages.blocks(text))])[0]
        right, total = right + sum(got == np.array(labels)), total + len(labels)
    assert right / total > 0.97


def test_page_head_without_end_tag():
    texts = lambda page: [b[1] for b in pages.blocks(page)]
    head = "<html><head><meta charset=utf-8><title>t</title><style>s</style><link href=x>\n"
    for start in ("<body>", "<div>", "<img src=x>", "<iframe>i</iframe>", "<head>", "</head><body>"):
        assert texts(f"{head}{start}<p>a</p><p>b") == ["a", "b"]
    assert texts(f"{head}a <b>b</b>") == ["a b"]


def brute_repeats(rows):
    seen, out = {}, []
    for k, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (k, at)) != (k, at):
                gone[at : at + 100] = True
        out.append((k, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    shared = [prose(n, rng) for n in (17, 25, 40, 90)]
    rows = [(k, " ".join(rng.choice(shared) if rng.random() < 0.3 else prose(12, rng) for _ in range(8))) for k in range(120)]
    rows += [(200, rows[3][1]), (201, None), (202, ""), (203, "ab" * 400), (204, "short")]
    got = repeats.remove_repeats(documents(spark, rows).repartition(5)).collect()
    assert sorted((r.id, bytes(r.kept)) for r in got) == brute_repeats(rows)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_repeats_around_a_crowded_phrase_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", 12)
    rng = random.Random(9)
    phrase = "all rights reserved by the owners of this site and their heirs"
    ends = [prose(15, rng) for _ in range(6)]
    rows = [(k, f"{rng.choice(ends)} {phrase} {rng.choice(ends)} {prose(9, rng)} {phrase} {prose(9, rng)}") for k in range(150)]
    rows += [(150, rows[7][1]), (150, rows[7][1]), (151, phrase * 9)]
    got = {(r.id, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, rows).repartition(5)).collect()}
    assert got == set(brute_repeats(list(dict(rows).items())))


def test_runs_are_merged_in_order():
    rng = random.Random(6)
    for count in (1, 2, 5, 8):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 40))) for _ in range(count)]
        coded = [(repeats.front_coded(r), np.array([len(s) for s in r], np.int64)) for r in runs]
        out = list(repeats.merged([repeats.decoded(*c, sizes) for c, sizes in coded]))
        assert [o[1] for o in out] == sorted(s for r in runs for s in r)
        assert all(repeats._common(a[1], b[1], 0) == b[2] for a, b in zip(out, out[1:]))
