"""Main text of web pages: a recurrent network labels every block of a page.

A page is cut into blocks of text with the elements around them.  A
bidirectional LSTM reads the blocks in order, each as the vectors of its tag path
(element names, classes and ids), of its hashed words and a few measures, and
tells article text from menus, adverts, footers, comments and the like.  As it
reads the page from both ends, a block is judged by what stands around it too.

The network is small, written with numpy and trained when needed: names such as
``article``, ``nav`` or ``sidebar`` label the blocks of a bounded sample of
pages, and from their texts further pages are put together under many layouts,
some without any telling names, so that the network also learns from length,
links and position.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from fleetlife.llm.texts import hash_words, text_slices

#: Pages that the network is trained on, at most, and the longest of them.
TRAINING_PAGES, TRAINING_PAGE_CHARS = 300, 200_000
#: Places of the hashed path names and words, and sizes of their vectors.
PATH_PLACES, PATH_SIZE, WORD_PLACES, WORD_SIZE, HIDDEN = 4096, 16, 4096, 6, 16
#: Innermost names that describe a block; of those further out only telling ones do.
DEPTH = 16

_BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol optgroup option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An element on the left ends an open one on the right.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head", "title"}}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Names of elements, classes and ids that mark what is not the article, and what is.
ASIDE_NAMES = "nav menu navbar navigation header masthead footer aside sidebar ad ads advert advertisement banner sponsor sponsored promo cookie consent notice alert form search login signup newsletter subscribe comment comments reply respond share social related recommended breadcrumb breadcrumbs pagination widget toolbar button select textarea dialog popup modal head title copyright legal".split()
MAIN_NAMES = "article main content post entry story".split()
#: Inside an article these hold its headline, not what stands around it.
HEADLINE_NAMES = "header title".split()
_TELLING = {*ASIDE_NAMES, *MAIN_NAMES}


@dataclass
class Block:
    """Text between two block-level tags, the names around it from the outside in, and its characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def known_path(names: tuple[str, ...]) -> tuple[str, ...]:
    """``names`` from the outside in, without those far out that tell nothing or come again further in."""
    if len(names) <= DEPTH:
        return names
    outer, inner = names[:-DEPTH], names[-DEPTH:]
    return (*(name for k, name in enumerate(outer) if name in _TELLING and name not in outer[k + 1 :]), *inner)


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text; scripts, styles, comments and markup are gone."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    at = linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else (), min(linked, len(text))))
        texts.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            texts.append(page[at : match.start()])
            if any(name == "a" for name, _ in stack[-3:]):
                linked += match.start() - at
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        block = name in _BLOCKS
        if block:
            close()
        elif name == "br":
            texts.append(" ")
        if match[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if not block and stack[k][0] in _BLOCKS:
                    break
        elif name not in _EMPTY:
            ended = _ENDS.get(name, set()) | ({"p"} if block else set())
            while stack and (stack[-1][0] in ended or block and stack[-1][0] not in _BLOCKS):
                stack.pop()  # an inline element left open ends with its block
            names = [w for found_ in _NAMES.findall(match[4]) for w in re.split(r"[^a-z]+", "".join(found_).lower()) if w] if match[4] else []
            outer = stack[-1][1] if stack else ()
            own = () if name in ("html", "body") or not block and name != "a" else (name,)
            stack.append((name, known_path((*outer, *own, *names))))
    texts.append(page[at:])
    close()
    return found


def named_label(block: Block) -> bool:
    """Whether the names around a block say that it belongs to the article."""
    start = next((k for k, name in enumerate(block.path) if name in MAIN_NAMES), None)
    if start is None:
        return False
    inside = (name for name in block.path[start:] if name not in HEADLINE_NAMES)
    return not any(name in ASIDE_NAMES for name in (*block.path[:start], *inside))


_place = {}


def _path_place(name: str) -> int:
    if name not in _place:
        if len(_place) > 100_000:
            _place.clear()
        _place[name] = zlib.crc32(name.encode("utf-8", "replace")) % PATH_PLACES
    return _place[name]


_WORDS = np.random.default_rng(5).normal(0, 1, (WORD_PLACES, WORD_SIZE)).astype(np.float32)


class Features:
    """Numbers of a run of blocks: path places with their offsets, word vectors and measures."""

    def __init__(self, blocks: list[Block]):
        self.places = np.array([_path_place(n) for b in blocks for n in b.path] or [0], np.int64)
        self.sizes = np.array([len(b.path) for b in blocks], np.int64)
        hashes, offsets = hash_words([b.text for b in blocks])
        sums = np.concatenate([np.zeros((1, WORD_SIZE)), np.cumsum(_WORDS[(hashes % np.uint64(WORD_PLACES)).astype(np.int64)], axis=0, dtype=np.float64)])
        n = np.maximum(np.diff(offsets), 1)[:, None]
        chars = np.array([len(b.text) for b in blocks], float)
        linked = np.array([b.linked for b in blocks]) / np.maximum(chars, 1)
        closed = np.array([b.text[-1] in ".!?…\"'”»:" for b in blocks], float)
        measures = np.stack([np.log1p(chars) / 4 - 1, linked, closed], axis=1)
        self.rest = np.concatenate([(sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(n) / 4, measures], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM direction over ``x`` (steps, pages, inputs); masked steps keep the state."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        both = np.concatenate([x[t], h], axis=1)
        gates = both @ w + b
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        new = f * c + i * g
        tanh, m = np.tanh(new), mask[t][:, None]
        kept.append((both, i, f, o, g, c, tanh, m))
        c, h = m * new + (1 - m) * c, m * o * tanh + (1 - m) * h
        out[t] = h
    return out, kept


def _backward(grad: np.ndarray, kept: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of inputs, weights and bias from that of the outputs."""
    inputs = w.shape[0] - HIDDEN
    dx, dw, db = np.empty((*grad.shape[:2], inputs), np.float32), np.zeros_like(w), np.zeros(w.shape[1], np.float32)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        both, i, f, o, g, c, tanh, m = kept[t]
        dh = dh + grad[t]
        dnew = m * (dc + dh * o * (1 - tanh**2))
        gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
        back = gates @ w.T
        dw += both.T @ gates
        db += gates.sum(axis=0)
        dx[t], dh, dc = back[:, :inputs], back[:, inputs:] + (1 - m) * dh, dnew * f + (1 - m) * dc
    return dx, dw, db


class BlockLabeller:
    """The network: path vectors, two LSTM directions and one output for each block."""

    def __init__(self, seed: int = 3):
        rng, inputs = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 3
        scale = (inputs + HIDDEN) ** -0.5
        self.weights = {"path": rng.normal(0, 0.3, (PATH_PLACES, PATH_SIZE)), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        for side in "lr":
            self.weights[f"w{side}"], self.weights[f"b{side}"] = rng.normal(0, scale, (inputs + HIDDEN, 4 * HIDDEN)), np.zeros(4 * HIDDEN)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _inputs(self, features: Features) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, PATH_SIZE)), np.cumsum(self.weights["path"][features.places], axis=0, dtype=np.float64)])
        ends = np.cumsum(features.sizes)
        return np.concatenate([(sums[ends] - sums[ends - features.sizes]).astype(np.float32), features.rest], axis=1)

    def _run(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-odds of every block for pages that follow each other in ``x``."""
        steps, pages = sizes.max(), len(sizes)
        page = np.repeat(np.arange(pages), sizes)
        step = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        back = np.repeat(sizes, sizes) - 1 - step
        mask = (np.arange(steps)[:, None] < sizes).astype(np.float32)
        sides = []
        for side, at in (("l", step), ("r", back)):
            padded = np.zeros((steps, pages, x.shape[1]), np.float32)
            padded[at, page] = x
            sides.append(_forward(padded, mask, self.weights[f"w{side}"], self.weights[f"b{side}"]))
        state = np.concatenate([sides[0][0][step, page], sides[1][0][back, page]], axis=1)
        return state @ self.weights["out"] + self.weights["bias"], (state, sides, step, back, page)

    def predict(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For every page, which of its blocks belong to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, blocks in enumerate(pages) if blocks), key=lambda k: len(pages[k]))
        for part in (order[k : k + 128] for k in range(0, len(order), 128)):  # of similar length
            sizes = np.array([len(pages[k]) for k in part])
            odds, _ = self._run(self._inputs(Features([b for k in part for b in pages[k]])), sizes)
            for k, found in zip(part, np.split(odds > 0, np.cumsum(sizes)[:-1]), strict=True):
                out[k] = found
        return out

    def fit(self, pages: list[list[Block]], labels: list[list[bool]], epochs: int = 12, rate: float = 0.01, seed: int = 4) -> None:
        """Train on labelled pages with Adam."""
        rng = np.random.default_rng(seed)
        order = sorted((k for k, blocks in enumerate(pages) if blocks), key=lambda k: len(pages[k]))
        batches = []
        for part in (order[k : k + 32] for k in range(0, len(order), 32)):
            truth = np.array([x for k in part for x in labels[k]], np.float32)
            batches.append((Features([b for k in part for b in pages[k]]), np.array([len(pages[k]) for k in part]), truth))
        first, second, t = {k: np.zeros_like(v) for k, v in self.weights.items()}, {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for epoch in range(epochs):
            for k in rng.permutation(len(batches)):
                t += 1
                grads = self._gradients(*batches[k])
                for name, g in grads.items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.01 * (g * g - second[name])
                    step = rate * (1 - epoch / epochs) * first[name] / (1 - 0.9**t) / (np.sqrt(second[name] / (1 - 0.99**t)) + 1e-6)
                    self.weights[name] = (self.weights[name] - step).astype(np.float32)

    def _gradients(self, features: Features, sizes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        x = self._inputs(features)
        odds, (state, sides, step, back, page) = self._run(x, sizes)
        wrong = ((_sigmoid(odds) - truth) / len(truth)).astype(np.float32)
        grads = {"out": state.T @ wrong, "bias": wrong.sum(keepdims=True)}
        dstate, dx = wrong[:, None] * self.weights["out"], 0
        for side, at, (out, kept), part in (("l", step, sides[0], dstate[:, :HIDDEN]), ("r", back, sides[1], dstate[:, HIDDEN:])):
            grad = np.zeros_like(out)
            grad[at, page] = part
            din, grads[f"w{side}"], grads[f"b{side}"] = _backward(grad, kept, self.weights[f"w{side}"])
            dx = dx + din[at, page]
        path = np.zeros_like(self.weights["path"])
        if features.sizes.sum():
            np.add.at(path, features.places, np.repeat(dx[:, :PATH_SIZE], features.sizes, axis=0))
        return grads | {"path": path}


#: Ways to write an article and what surrounds it, for composed training pages.
_ARTICLES = ("article", "main", "main article", "div content", "div main", "div post", "div entry content", "section story", "div article", "div", "section", "div div", "td")
_HEADLINES = ("header h1", "header h1 entry title", "h1 title", "h1 post title", "header div h1", "header p")
_ARTICLE_PARTS = ("p", "p", "p", "p", "h1", "h2", "h3", "blockquote p", "ul li", "ol li", "table tr td", "pre", "div", "div p", "section p")
_LINKS = ("nav ul li a", "div menu a", "ul li a", "div navbar ul li a", "header nav a", "footer ul li a", "aside ul li a", "div breadcrumb a", "div related ul li a", "div share a", "div a")
_ASIDES = (
    "head title", "header p", "header h1", "header div", "div header p", "footer p", "footer", "footer div", "div footer p", "aside p", "aside h2", "aside", "div sidebar p", "div sidebar h3",
    "div ad", "div advert p", "div ads", "aside ad p", "div banner", "div promo p", "div sponsored p", "div notice", "div notice p", "div alert p", "div cookie consent p", "form label", "form p", "form", "form button",
    "div newsletter form p", "div login form label", "section comments p", "div comments p", "div comments div comment p", "ol comments li comment p", "div comment", "section comments h2", "div reply p", "div popup p", "nav p", "nav",
)


def composed_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[bool]]:
    """A training page in a random layout, with texts of real pages in every role."""
    blocks, labels = [], []
    around = () if rng.random() < 0.5 else ("div", "page")

    def text(most: int) -> str:
        return texts[rng.integers(len(texts))][: int(rng.integers(10, most))].strip() or "-"

    def put(path: str, words: str, main: bool, outer: tuple[str, ...] = around) -> None:
        names = tuple(path.split())
        blocks.append(Block(words, known_path((*outer, *names)), len(words) if names[-1] == "a" else 0))
        labels.append(main)

    def surroundings(outer: tuple[str, ...] = around) -> None:
        kinds = [k for k in _ASIDES if outer == around or not any(name in HEADLINE_NAMES for name in k.split())]
        for _ in range(rng.integers(0, 4)):
            kind = kinds[rng.integers(len(kinds))]
            for _ in range(rng.integers(1, 4)):
                put(kind, text(400), False, outer)
            if rng.random() < 0.5:
                links = _LINKS[rng.integers(len(_LINKS))]
                for _ in range(rng.integers(2, 9)):
                    put(links, text(25), False, outer)

    surroundings()
    article = _ARTICLES[rng.integers(len(_ARTICLES))]
    named = any(name in MAIN_NAMES for name in article.split())
    if named and rng.random() < 0.5:
        put(f"{article} {_HEADLINES[rng.integers(len(_HEADLINES))]}", text(90), True)
    for _ in range(rng.integers(1, 14)):
        part = _ARTICLE_PARTS[rng.integers(len(_ARTICLE_PARTS))]
        put(f"{article} {part}", text(60 if part[0] == "h" else 1500) if named else text(1500) + " " + text(600), True)
        if named and rng.random() < 0.1:
            surroundings((*around, *article.split()))
    surroundings()
    return blocks, labels


def train_labeller(pages: list[str], composed: int = 700, seed: int = 6) -> BlockLabeller:
    """A labeller trained on these pages and on pages composed of their texts."""
    blocks = [page_blocks(p) for p in pages]
    labels = [[named_label(b) for b in page] for page in blocks]
    telling = [k for k, page in enumerate(labels) if any(page)]
    texts = [b.text for page in blocks for b in page] or ["Words of a page."]
    rng = np.random.default_rng(seed)
    made = [composed_page(rng, texts) for _ in range(composed)]
    labeller = BlockLabeller()
    labeller.fit([*(blocks[k] for k in telling), *(b for b, _ in made)], [*(labels[k] for k in telling), *(x for _, x in made)])
    return labeller


def extract_text(pages: DataFrame, html_column: str = "html", id_column: str = "page_id") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its code points, in place of the HTML.

    The text is the article's blocks in page order, joined by a space, each with
    character references decoded and white space turned into single spaces.  It
    is empty for a null or empty page and for one without an article.  Columns
    that are already called ``text`` or ``n_chars`` are replaced, all others stay.
    """
    source = F.col(html_column).cast("string")
    usable = pages.where(F.length(source).between(1, TRAINING_PAGE_CHARS))
    sample = usable.orderBy(F.xxhash64(F.col(id_column), source)).select(source.alias("html")).limit(TRAINING_PAGES).collect()
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller([row["html"] for row in sample]).weights)
    rest = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller()
        labeller.weights = shared.value
        for batch in text_slices(batches, html_column):
            found = [page_blocks(p) if p else [] for p in batch.column(html_column).to_pylist()]
            texts = [" ".join(b.text for b, main in zip(page, use, strict=True) if main) for page, use in zip(found, labeller.predict(found), strict=True)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), sizes], [*rest, "text", "n_chars"])

    schema = pages.select(*rest).schema.add("text", StringType()).add("n_chars", LongType())
    return pages.select(*rest, source.alias(html_column)).mapInArrow(run, schema)
