"""Main text of web pages, chosen block by block with a conditional random field.

A page is cut into leaf blocks: runs of text between block-level tags.  Each block is described by
its ancestors (tags and the words of their class and id names) and its text (length, links,
punctuation).  A linear-chain CRF labels the blocks of a page together, as article or as
surroundings, and Viterbi decoding keeps the best sequence.

The model learns from pages that mark their article up (``article`` or ``main``).  Most pages on the
web do not, so each training page is also shown with the containers renamed as sites name them.
Training uses up to ``TRAINING_PAGES`` pages, those with the smallest hash of their id.  If no page
marks its article up, the model learns from ``EXAMPLES``.

Null and empty pages, and pages without any article text, give an empty text.  Tags that are cut off
at the end of a page are dropped.  Line breaks inside a block are white space.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import read_table

TRAINING_PAGES = 200
EPOCHS = 8
DIMENSIONS = 1 << 13

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
HIDDEN_TAGS = frozenset("head iframe noscript object script select style svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag that ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# What sites call the container of an article, and those of its surroundings.
ARTICLE_NAMES = "article main content post entry story body text page single".split()
OTHER_NAMES = (
    "nav menu navigation breadcrumb header masthead banner footer aside sidebar widget related recommended ad ads advert "
    "advertisement sponsored promo cookie consent notice alert popup modal form login search subscribe newsletter signup "
    "comments comment replies disqus share social tags pagination copyright").split()

# Pages in common layouts, with their article marked.
EXAMPLES = [
    """<body><div><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/c>Contact us</a></li></ul></div>
    <article><h1>Ferry returns to the north harbour</h1><p>After two years of repairs, the ferry sails again from Monday.
    Crossings start at six in the morning, and the last boat leaves at ten.</p><p>The town paid for a new engine, which needs
    a third less fuel. Tickets cost the same as before, said the harbour office.</p><h2>Timetable</h2><p>Boats leave every
    hour; on Sundays, every two hours.</p></article><div><p><a href=/a>Bridge closed for the weekend</a></p>
    <p><a href=/b>Ten walks along the coast</a></p></div><div><p>© Harbour News. All rights reserved.</p></div></body>""",
    """<body><table><tr><td><a href=1>Start</a></td><td><a href=2>Recipes</a></td><td><a href=3>Links</a></td></tr></table>
    <table><tr><td><main><h1>Bread without kneading</h1><p>Mix the flour, the salt and the yeast in a large bowl, then pour in
    the water. Stir until no dry flour is left, cover the bowl and wait until the next day.</p><p>Heat the oven with the pot
    inside. Fold the dough twice, let it rest, and bake it for half an hour with the lid on.</p><p>Let it cool before you cut
    it.</p></main></td></tr></table><table><tr><td><a href=4>Back</a> | <a href=5>Next page</a></td></tr><tr><td>Visitors:
    10482</td></tr><tr><td>© the baker</td></tr></table></body>""",
    """<body><p><a href=/>Index</a> <a href=/m>Map</a></p><article><h2>How the tower clock works</h2><p>A weight of forty
    kilograms drives the clock. It hangs on a rope, and someone has to wind it up every third day.</p><ul><li>The pendulum
    swings once in two seconds, in summer a little slower.</li><li>The hands are made of copper, so they do not rust.</li></ul>
    <p>Visitors can see the works on the first Saturday of each month, if the stairs are dry.</p></article><p>Search</p>
    <p>Sign in</p><p><a href=/p>Privacy</a></p><p>© Museum society</p></body>"""]


class Blocks(HTMLParser):
    """Collects (text, ancestor names, share of linked characters) of a page's leaf blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []
        self.found: list[tuple[str, frozenset[str], float]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = self.open[-1][1] if self.open else frozenset()
            self.found.append((text, names, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def drop(self, position: int) -> None:
        for tag, _ in self.open[position:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"
        del self.open[position:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        for k in range(len(self.open) - 1, -1, -1) if tag in CLOSES else ():
            if self.open[k][0] in CLOSES[tag]:
                self.drop(k)
                break
            if self.open[k][0] in BLOCK_TAGS:
                break
        names = self.open[-1][1] if self.open else frozenset()
        own = {tag} if tag in BLOCK_TAGS else set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                own.update(w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", value))
        self.open.append((tag, names | own if own else names))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.drop(k)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[tuple[str, frozenset[str], float]]:
    parser = Blocks()
    parser.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html or ""))
    parser.close()
    parser.flush()
    return parser.found


def text_features(text: str, linked: float) -> list[str]:
    words = text.count(" ") + 1
    stops = sum(map(text.count, ".,;:?!"))
    return ["bias", f"words {min(7, words.bit_length())}", f"linked {int(4 * linked)}",
            f"stops {min(3, stops)}", f"sign {'©' in text}"]


def slots(names: frozenset[str], text: list[str]) -> list[int]:
    """Where a block's features lie in the weight table."""
    return [crc32(f.encode()) % DIMENSIONS for f in [f"in {n}" for n in names] + text]


class PageModel:
    """Weights of the features (for the label article) and of label pairs."""

    def __init__(self) -> None:
        self.weights = np.zeros(DIMENSIONS)
        self.pairs = np.zeros((2, 2))

    def scores(self, page: list[list[int]]) -> list[float]:
        return [float(self.weights[s].sum()) for s in page]

    def decode(self, page: list[list[int]]) -> list[int]:
        """The best label sequence (Viterbi)."""
        (oo, oa), (ao, aa) = self.pairs.tolist()
        other = article = 0.0
        back = []
        for s in self.scores(page):
            from_other, from_article = (other + oo >= article + ao), (other + oa > article + aa)
            other, article = max(other + oo, article + ao), max(other + oa, article + aa) + s
            back.append((0 if from_other else 1, 0 if from_article else 1))
        labels, label = [], int(article > other)
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]

    def learn(self, page: list[list[int]], labels: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled page (forward-backward)."""
        n, scores = len(page), np.array(self.scores(page))
        emit = np.stack([np.zeros(n), scores], axis=1)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = emit[0]
        for i in range(1, n):
            ahead[i] = emit[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.pairs))
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.pairs + emit[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        article = np.exp(ahead[:, 1] + behind[:, 1] - total)
        both = np.exp(ahead[:-1, :, None] + self.pairs + (emit + behind)[1:, None, :] - total).sum(0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1], labels[1:]), 1)
        self.pairs += rate * (seen - both) / n
        for s, label, p in zip(page, labels, article, strict=True):
            self.weights[s] += rate * (label - p)


def training_views(html: str, rng: random.Random) -> Iterator[tuple[list[list[int]], list[int]]]:
    """The page as it is and with its containers renamed, each with the blocks' labels.

    Where containers are renamed, some runs of the article's blocks move to the surroundings: comments
    and notices can read like an article.
    """
    blocks = leaf_blocks(html)
    marked = {"article", "main"}
    labels = [int(bool(names & marked) and not names & set(OTHER_NAMES)) for _, names, _ in blocks]
    if not any(labels):
        return
    texts = [text_features(text, linked) for text, _, linked in blocks]
    yield [slots(names, t) for (_, names, _), t in zip(blocks, texts, strict=True)], labels
    for _ in range(3):
        around = set(rng.sample(ARTICLE_NAMES, 2))
        page, shown, moved = [], [], 0
        for (_, names, _), t, label in zip(blocks, texts, labels, strict=True):
            if moved == 0 and (not label or rng.random() < 0.15):
                moved, inside = rng.randint(1, 4), rng.random() < 0.5
                other = {rng.choice(OTHER_NAMES)} | (around if inside else set())
            article = label and moved == 0
            moved = max(0, moved - 1)
            kept = names - marked - set(OTHER_NAMES) | {"div"}
            page.append(slots(frozenset(kept | (around if article else other)), t))
            shown.append(int(article))
        yield page, shown


def train(pages: list[str]) -> PageModel:
    """Fit the field on pages that mark up their article, or on the examples if none does."""
    rng, model = random.Random(5), PageModel()
    views = [v for html in pages for v in training_views(html, rng)]
    if not views:
        views = [v for _ in range(TRAINING_PAGES // len(EXAMPLES)) for html in EXAMPLES for v in training_views(html, rng)]
    for epoch in range(EPOCHS):
        rng.shuffle(views)
        for page, labels in views:
            model.learn(page, labels, 0.2 / (1 + epoch))
    return model


def main_text(html: str | None, model: PageModel) -> str:
    blocks = leaf_blocks(html)
    labels = model.decode([slots(names, text_features(text, linked)) for text, names, linked in blocks])
    return "\n\n".join(text for (text, _, _), label in zip(blocks, labels, strict=True) if label)


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), shared.value) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(extracted, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole page table."""
    pages = read_table(spark, tables_dir, "pages")
    # The sample's ids are found first, so that no other page leaves its task.
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    ids = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = pages.join(F.broadcast(ids), "page_id", "left_semi").select("page_id", "html").collect()
    return extract(pages, train([r.html for r in sorted(sample, key=lambda r: r.page_id)]))
