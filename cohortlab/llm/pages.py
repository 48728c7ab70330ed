"""Main text of web pages, block by block, with a recurrent labeller.

A page is cut into leaf blocks: stretches of text between block-level tags.  A
block is described by hashed vectors of the tags, classes and ids around it and of
its words.  A bidirectional LSTM reads the blocks of a page in order, so each is
judged by what comes before and after it, and labels it main text or not.

The labeller is trained on pages composed here: layouts put together at random from
the elements and class names that sites commonly use, with invented words.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH, WORDS, HIDDEN = 192, 32, 16
INPUT = PATH + WORDS + 4
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TEXT = frozenset("script style noscript template title textarea select option button svg iframe object canvas head".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
_RAW_END = {name: re.compile(rf"</{name}(?:\s[^>]*)?>", re.I) for name in RAW}
#: Elements that can stand in a head.  Any other, or text, ends a head without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose end tag may be left out: a new one ends the one before.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: A comment, a tag or another declaration.  A quote opens a value only after "=" and if it
#: is closed.  What a page ends in the middle of is markup to its end.  No part is tried twice.
_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)""", re.S
)
#: So many of the nearest elements describe a block.
NEAR = 64
_NAMES = re.compile(r"""(?:\s|^)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_PARTS = re.compile(r"[a-z]+")


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """What describes an element: its tag, and the parts of its class, id and role."""
    if not attributes or attributes.isspace():
        return (tag,)
    found = {p for k, v in _NAMES.findall(attributes) for p in _PARTS.findall(f"{k} {v}".lower() if k.lower() == "hidden" else v.lower())}
    return (tag, *(f".{p}" for p in sorted(found)))


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The leaf blocks of a page: names around it, text, and how many of its
    characters are in links.  Scripts, styles, forms' values and comments are left
    out; character references are decoded and white space is single."""
    page, out, at = page or "", [], 0
    around: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked = hidden = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                out.append((tuple(n for _, names in around[-NEAR:] for n in names if n not in INLINE), joined, linked))
            text.clear()
        linked = 0

    def leave() -> None:
        nonlocal hidden
        name, _ = around.pop()
        opened[name] -= 1
        hidden -= name in HIDDEN_TEXT

    def leave_all(name: str) -> None:
        """Ends the innermost ``name`` and everything in it, if there is one."""
        if left := opened[name]:
            while opened[name] == left:
                leave()

    def add(piece: str) -> None:
        nonlocal linked
        if hidden and around[-1][0] == "head" and piece.strip():
            leave_all("head")
        if piece and not hidden:
            text.append(piece)
            linked += len(piece) * bool(opened["a"])

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if hidden and not tag[1] and name not in IN_HEAD:
            leave_all("head")
        if name not in INLINE:
            flush()
        elif name == "br":
            add(" ")
        if tag[1]:
            leave_all(name)
        elif name in RAW:
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            ends = CLOSES.get(name, ())
            while around and (around[-1][0] in ends or around[-1][0] in INLINE and any(opened[e] for e in ends)):
                leave()
            around.append((name, _names(name, tag[3])))
            opened[name] += 1
            hidden += name in HIDDEN_TEXT
    add(page[at:])
    flush()
    return out


def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


def _path_vector(names: tuple[str, ...]) -> np.ndarray:
    """Two hashed places for each name; those of the nearest elements count most."""
    vector = np.zeros(PATH, np.float32)
    for depth, name in enumerate(reversed(names)):
        for salt in "ab":
            vector[_slot(salt + name, PATH)] += 0.5 + 0.5 / (1 + depth)
    return vector


def features(found: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.zeros((len(found), INPUT), np.float32)
    for k, (names, text, linked) in enumerate(found):
        words = text.lower().split()
        out[k, :PATH] = _path_vector(names)
        slots = np.fromiter((_slot(w, WORDS) for w in words), np.int64, len(words))
        out[k, PATH : PATH + WORDS] = np.bincount(slots, minlength=WORDS) / len(words)
        out[k, -4:] = np.log1p(len(words)) / 4, min(1, linked / len(text)), k / len(found), text[-1] in ".!?"
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output for each block.  ``weights``: for either
    direction the matrix of its gates, then the output layer."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, rng: np.random.Generator) -> Labeller:
        gates = [rng.normal(0, 0.1, (INPUT + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for g in gates:
            g[-1, HIDDEN : 2 * HIDDEN] = 1  # remember, to begin with
        return cls([*gates, rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)])

    @staticmethod
    def _read(x: np.ndarray, mask: np.ndarray, gates: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each block of x (block, page, input); a page's end leaves its state."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        given = x @ gates[:INPUT] + gates[-1]
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ gates[INPUT:-1]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            if keep:
                steps.append((h, c, i, f, o, g, new, m))
            c = m * new + (1 - m) * c
            h = m * o * np.tanh(new) + (1 - m) * h
            states[t] = h
        return states, steps

    def _run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        ahead, a = self._read(x, mask, self.weights[0], keep)
        back, b = self._read(x[::-1], mask[::-1], self.weights[1], keep)
        joined = np.concatenate((ahead, back[::-1]), axis=2)
        return _sigmoid(joined @ self.weights[2][:-1] + self.weights[2][-1]), joined, a, b

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Main text or not, for every block of every page."""
        out: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        order, start = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k])), 0
        while start < len(order):
            # Pages of like length are read together, about 20,000 blocks at a time.
            end = start + 1
            while end < len(order) and (end - start + 1) * len(pages[order[end]]) <= 20_000:
                end += 1
            x, mask = padded([pages[k] for k in order[start:end]])
            chance = self._run(x, mask)[0]
            for n, k in enumerate(order[start:end]):
                out[k] = chance[: len(pages[k]), n] >= 0.5
            start = end
        return out

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        chance, joined, a, b = self._run(x, mask, keep=True)
        error = ((chance - y) * mask / mask.sum()).astype(np.float32)
        top = np.append(np.einsum("tp,tph->h", error, joined), error.sum())
        out = []
        for k, (steps, inputs, e) in enumerate(((a, x, error), (b, x[::-1], error[::-1]))):
            gates, grad = self.weights[k], np.zeros_like(self.weights[k])
            layer = self.weights[2][k * HIDDEN : (k + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                h, c, i, f, o, g, new, m = steps[t]
                dh = dh + e[t][:, None] * layer
                bent = np.tanh(new)
                dn = m * (dc + dh * o * (1 - bent * bent))
                dz = np.concatenate((dn * g * i * (1 - i), dn * c * f * (1 - f), m * dh * bent * o * (1 - o), dn * i * (1 - g * g)), axis=1)
                grad[:INPUT] += inputs[t].T @ dz
                grad[INPUT:-1] += h.T @ dz
                grad[-1] += dz.sum(0)
                dh, dc = (1 - m) * dh + dz @ gates[INPUT:-1].T, (1 - m) * dc + dn * f
            out.append(grad)
        return [*out, top.astype(np.float32)]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


#: Class names of main text, and of what is around it.
MAIN = "content article post entry story body text main copy prose page single".split()
ASIDE = {
    "nav": "nav menu navbar breadcrumb links tabs", "header": "header masthead banner top branding logo", "footer": "footer bottom copyright legal colophon",
    "aside": "sidebar widget related rail recommended popular tags", "div": "ad ads advert advertisement sponsor sponsored promo banner",
    "section": "comments comment reply replies discussion disqus respond", "form": "form search newsletter signup subscribe login contact",
    "div ": "notice cookie consent alert popup modal gdpr banner message", "ul": "share social follow pagination pager menu",
}


def compose_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and which of its blocks are main text."""
    letters = "aeiounrstldmcpéäñ"
    words = lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))
    labels: list[bool] = []

    def named(tag: str, names: list[str], main: bool) -> str:
        name = rng.choice(names)
        if rng.random() < 0.4:
            name = rng.choice([f"{name}-{rng.choice(['wrap', 'box', 'area', 'inner', 'block', 'item', 'list'])}", f"site-{name}" if not main else f"the-{name}", f"{name}_{rng.randint(1, 9)}"])
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">'

    def aside(kind: str) -> str:
        tag, names = kind.strip(), ASIDE[kind].split()
        own = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        tag = tag if own or rng.random() < 0.5 else "div"
        parts = []
        for _ in range(rng.choice((1, 1, 2, 4, 7))):
            labels.append(False)
            body = words(rng.choice((1, 2, 4, 9, 25, 60) if kind == "section" else (1, 1, 2, 4, 9, 20))) + rng.choice((".", ".", "", "!", "%"))
            body = f'<a href="/x">{body}</a>' if rng.random() < (0.8 if kind in ("nav", "ul") else 0.2) else body
            parts.append(f"<li>{body}</li>" if tag in ("nav", "ul") else rng.choice(("<p>{}</p>", "<div>{}</div>", "<span>{}</span><hr>")).format(body))
        inner = "".join(parts)
        if len(parts) == 1 and rng.random() < 0.5:
            inner = body
        return (f"<{tag}>" if own else named(tag, names, False)) + (f"<ul>{inner}</ul>" if tag == "nav" else inner) + f"</{tag}>"

    def paragraph() -> str:
        labels.append(True)
        tag = rng.choice(("p",) * 8 + ("h2", "h3", "blockquote", "pre", "div"))
        body = words(rng.choice((3, 8)) if tag[0] == "h" else rng.choice((2, 6, 15, 40, 80))) + rng.choice((".", ".", "", "!", "%"))
        body = rng.choice((body, body, body, f"<b>{body}", f'{body} <a href="/y">{words(2)}</a>.'))
        return f"<{tag}>{body}</{tag}>"

    page = [aside(k) for k in rng.sample(("nav", "header", "div", "div ", "ul", "form", "aside"), rng.randint(0, 4))]
    tag = rng.choice(("article", "article", "main", "div", "div", "section"))
    plain = tag in ("article", "main") and rng.random() < 0.6
    page.append(f"<{tag}>" if plain else named(tag, MAIN, True))
    if rng.random() < 0.7:
        labels.append(True)
        page.append(f"<h1>{words(rng.randint(2, 12))}</h1>")
    for _ in range(rng.choice((1, 2, 4, 8, 14))):
        page.append(paragraph())
        if rng.random() < 0.08:
            page.append(aside(rng.choice(("div", "aside", "ul", "form", "div "))))
    if rng.random() < 0.15:
        page.append(aside("section"))
    page.append(f"</{tag}>")
    page += [aside(k) for k in rng.sample(("section", "aside", "footer", "footer", "div", "form", "ul", "nav"), rng.randint(0, 4))]
    return "<html><body>" + "".join(page) + "</body></html>", labels


def train(pages: int = 3000, passes: int = 4, seed: int = 3) -> Labeller:
    """A labeller fitted to made-up pages by Adam."""
    rng, model = random.Random(seed), Labeller.new(np.random.default_rng(seed))
    examples = []
    while len(examples) < pages:
        page, labels = compose_page(rng)
        found = blocks(page)
        if len(found) == len(labels):
            examples.append((features(found), np.array(labels, np.float32)))
    mean, spread, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for _ in range(passes):
        examples.sort(key=lambda e: len(e[1]) + rng.random() * 8)
        batches = [examples[k : k + 32] for k in range(0, len(examples), 32)]
        rng.shuffle(batches)
        for batch in batches:
            x, mask = padded([e[0] for e in batch])
            y = np.zeros(mask.shape, np.float32)
            for k, (_, labels) in enumerate(batch):
                y[: len(labels), k] = labels
            step += 1
            for w, g, m, s in zip(model.weights, model.gradients(x, mask, y), mean, spread):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, model: Labeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every row: the blocks labelled main text, in page
    order, joined by a space.  Empty where there are none, as for a null page."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                found = [blocks(page.as_py()) for page in batch.column(2)]
                labels = labeller.label([features(f) for f in found])
                texts = [" ".join(b[1] for b, keep in zip(f, label) if keep) for f, label in zip(found, labels)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
