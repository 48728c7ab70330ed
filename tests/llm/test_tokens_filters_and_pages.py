"""Token counts, aligned tokenizers, the filter audit and page reading against plain
versions of the same rules.

All texts and pages here are made up for the tests, broken markup included.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlab.llm import alignment, filter_audit, pages, queries, token_counts

RNG = random.Random(11)
SIGNS = [*"ab e▁\r\n\té世()<>s' \0​😀\x1c\x85\xa0", "<|endoftext|>", "</s>", "<0x41>", " the", "and", "  ", "\n\n", "ing"]
TEXTS = ["".join(RNG.choices(SIGNS, k=RNG.randint(1, 40))) for _ in range(400)]
DOCS = [(k, t) for k, t in enumerate([*TEXTS, *TEXTS[:50], *["same text"] * 200, "  lead", "end  ", " ", "\n", "x" * 5000, "the ing " * 9000])]
ODD = [(-1, None), (-2, ""), (None, "same text"), (7, TEXTS[7])]
SCHEMA = "doc_id long, text string, n long, key string, n_a string, failed long"


def documents(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 1, "k", "a", 3) for r in rows], SCHEMA)


def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_tokenizer(spark):
    merges = token_counts.piece_merges(queries.tokenizer_file("piece_bpe_32k.model"))
    model = pieces()
    docs = documents(spark, DOCS + ODD)
    found = token_counts.count_tokens(docs, merges, out="n")
    assert sorted(found.columns) == sorted(docs.columns)
    want = Counter((i, len(model.encode(t or ""))) for i, t in DOCS + ODD)
    assert Counter((r.doc_id, r.n) for r in found.collect()) == want
    assert token_counts.count_tokens(docs.where("false"), merges).count() == 0


def test_counts_without_room_to_remember_and_without_cuts():
    merges = token_counts.piece_merges(queries.tokenizer_file("piece_bpe_32k.model"))
    model = pieces()
    small = token_counts.MergeCounter(merges.ranks, merges.single, most=3)
    whole = token_counts.MergeCounter(merges.ranks | {"s▁s": 10**6}, merges.single)
    assert merges.cut and not whole.cut
    for _, text in DOCS[:300]:
        want = len(model.encode(text))
        assert small.count(text) == want and len(small) <= 3
        if "s s" not in text.replace("▁", " "):
            assert whole.count(text) == want


def aligned_by_hand(text: str | None):
    """(first ids, second ids) of every group, from both whole tokenizations."""
    if not text:
        return []
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    model = pieces()
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(k, len(t)) for k, t in zip(encoded.ids, encoded.tokens)]
    b = []
    for k in model.encode(text):
        piece = model.id_to_piece(k)
        b.append((k, bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()))
    if b"".join(p for _, p in b) != (" " + text).encode():
        return []
    groups, x, y, at_a, at_b = [], [], [], 0, 0
    b = [(k, len(p)) for k, p in b]
    while a or b or x or y:
        if x and y and at_a == at_b:
            groups.append((x, y))
            x, y = [], []
        elif a and at_a <= at_b:
            k, size = a.pop(0)
            x, at_a = [*x, k], at_a + size
        else:
            k, size = b.pop(0)
            y, at_b = [*y, k], at_b + size
    return groups


def test_alignment_equals_whole_tokenizations(spark):
    rows = DOCS[:120] + DOCS[400:660] + ODD
    cache = {t: aligned_by_hand(t) for t in {t for _, t in rows}}
    links = {t: Counter((a, b) for x, y in groups for a in x for b in y) for t, groups in cache.items()}
    count = Counter(pair for _, t in rows for pair in links[t])
    most: dict[int, int] = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    want = Counter()
    for i, t in rows:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in cache[t])
        want[(
            i, sum(len(x) for x, _ in cache[t]), sum(len(y) for _, y in cache[t]), len(cache[t]), links[t].total(),
            sum(n for p, n in links[t].items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links[t].items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )] += 1
    aligner = alignment.Aligner(queries.tokenizer_file("byte_bpe_50k.json").read_text(), queries.tokenizer_file("piece_bpe_32k.model").read_bytes())
    docs = documents(spark, rows)
    for broadcast_pairs in (0, 1_000_000):
        got = alignment.align_texts(docs, aligner, broadcast_pairs=broadcast_pairs)
        assert Counter(tuple(r) for r in got.collect()) == want
    assert alignment.align_texts(docs.where("false"), aligner).count() == 0


def test_large_groups_are_counted_from_their_ids():
    aligner = alignment.Aligner(queries.tokenizer_file("byte_bpe_50k.json").read_text(), queries.tokenizer_file("piece_bpe_32k.model").read_bytes())
    texts = [t for _, t in DOCS[:300]] + ["the ing" * 30, ""]
    assert [c.to_pylist() for c in aligner.measure(texts)] == [c.to_pylist() for c in aligner.measure(texts, large=3)]


def test_audit_equals_running_every_order(spark):
    words = ["w%d" % k for k in range(400)]
    texts = [None, "", "A" * 30, " ".join(words), " ".join(words) + " $", " ".join(words[:90] * 3), "X " * 250, " ".join(words[:250]).upper(), "é&\x0b b"]
    rng = random.Random(3)
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None])) for k in range(300)] + [(5, texts[3], "en"), (5, texts[3], "en"), (None, texts[3], "de")]
    marks = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 200)}
    first: dict[str, int] = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))

    def fails(i, t):
        t = t or ""
        w = [x for x in t.replace("\x0b", " ").split(" ") if x]
        signs = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t)}
        return "".join(k for k, v in signs.items() if v) + "D" * any(c in "#$%&*|" for c in t) + "E" * (i is not None and i > first[t])

    want, removals = {}, Counter()
    for part in ("en", "de", ""):
        here = [(fails(i, t), *marks.get(i, (0, 0))) for i, t, lang in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, k in enumerate(order, 1):
                gone = [d for d in left if k in d[0]]
                left = [d for d in left if k not in d[0]]
                removals[part, k] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(k in d[0] for d in here) - len(gone), sum(d[0] == k for d in here),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, failed int, same string")
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: list(r)[3:-1] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.audit_filters(docs.where("false"), labels).count() == 0


def test_broken_tags_lose_no_text():
    texts = lambda page: [b[1] for b in pages.blocks(page)]
    assert texts("<p>a</p><img alt=Bob's><p>it</p><p>we don't know</p><p>x</p>") == ["a", "it", "we don't know", "x"]
    assert texts('<p>one</p><a title="x><p>two</p>') == ["one", "two"]
    assert texts('<p title = "a > b">c<p data-x=\'>\'>d') == ["c", "d"]
    assert texts('<script>a = "<!--"</script><p>kept</p><!-- <p>no</p> --><p>1 < 2</p><p') == ["kept", "1 < 2"]


def test_no_page_takes_long():
    size = 1 << 20
    for unit in ("<a ", "<div>", '<a ="<i>" ', '<a title="', "<!--", "<script>", "<b><p>", "<head>"):
        start = time.process_time()
        pages.blocks(unit * (size // len(unit)))
        assert time.process_time() - start < 8, unit


def test_main_text_of_a_table(spark):
    article = "<html><body><nav class=menu><ul><li><a href=/>home</a></li></ul></nav><article>" + "<p>some words of a story that goes on.</p>" * 6 + "</article></body></html>"
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (None, "v", ""), (3, "w", "<p")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    model = pages.train(pages=1500)
    found = pages.main_text(table, model)
    assert found.columns == ["page_id", "url", "text"]
    story = " ".join(["some words of a story that goes on."] * 6)
    assert Counter(map(tuple, found.collect())) == Counter({(1, "u", story): 2, (2, None, ""): 1, (None, "v", ""): 1, (3, "w", ""): 1})
    assert pages.main_text(table.where(F.lit(False)), model).count() == 0
