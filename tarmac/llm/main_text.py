"""Main text of web pages: a recurrent network labels every block in the context of its page.

No page comes with labels. Tags and class names with a plain meaning (article, nav, footer,
sidebar, comments and the like) label blocks of a bounded sample of pages. Training pages are
varied: known marks are sometimes hidden, and typical boilerplate is put in, so the network
learns to use neighbours and text as well and copes with layouts that the sample lacks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import block_labeller
from tarmac.llm.html_blocks import Block, blocks

#: Tag and class words that mark a page's article, and words that mark everything else.
MAIN = frozenset("article main content post entry story".split())
OTHER = frozenset(
    "nav menu navigation header masthead footer aside sidebar advert advertisement ad ads banner promo sponsored cookie consent notice popup modal form "
    "search login subscribe newsletter comment comments reply replies discussion disqus related recommended share social breadcrumb breadcrumbs pagination widget toolbar copyright".split()
)
#: Words of OTHER that hold no article, whatever the tags inside are called.
NEVER_MAIN = frozenset("nav footer aside sidebar comment comments".split())
#: What can hold a paragraph of an article.
LEAVES = (("p",), ("div",), ("ul", "li"), ("ol", "li"), ("table", "tr", "td"), ("td", "p"), ("blockquote", "p"), ("section", "div", "p"))
#: Cells for words of the tag path, and for words of the text.
PATH_CELLS, WORD_CELLS = 64, 16


def _cell(word: str, cells: int) -> int:
    return zlib.crc32(word.encode()) % cells


def remembered_cells() -> Callable[[str, int], int]:
    """`_cell` with a memory, which each task makes for itself: it cannot be sent to one."""
    return lru_cache(1 << 16)(_cell)


def vector(block: Block, cell: Callable[[str, int], int] = _cell) -> np.ndarray:
    """What the network sees of a block."""
    out = np.zeros(PATH_CELLS + WORD_CELLS + 3, np.float32)
    for word in block.path:
        if word not in ("html", "body"):
            out[cell(word, PATH_CELLS)] = 1
    cells = bytes([cell(word, WORD_CELLS) for word in block.text.lower().split(" ")])
    out[PATH_CELLS:-3] = np.bincount(np.frombuffer(cells, np.uint8), minlength=WORD_CELLS) / max(8, len(cells))
    out[-3] = block.linked
    out[-2] = min(len(block.text), 2000) ** 0.5 / 20
    out[-1] = block.text[-1] in ".!?"
    return np.minimum(out, 1)


def weak_label(block: Block) -> int:
    """1 for main text, 0 for the rest, -1 where no tag or class tells or an outer one says otherwise."""
    marks = [word for word in block.path if word in MAIN or word in OTHER]
    if not marks:
        return -1
    first = next((k for k, word in enumerate(marks) if word in MAIN), None)
    if first is None or not MAIN.issuperset(marks[first:]) or not NEVER_MAIN.isdisjoint(marks[:first]):
        return 0
    return -1 if first else 1


def _varied(page: list[Block], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of a page in another layout and with some boilerplate put in.

    Some or all telling names give way to plain ones, paragraphs of the article become list items,
    cells or the like, and the article's class can hold a word that elsewhere means boilerplate.
    """
    labels = [weak_label(block) for block in page]
    others = sorted(OTHER)
    nameless = random.random() < 0.4
    hidden = MAIN | OTHER if nameless else MAIN if random.random() < 0.3 else frozenset()
    here = sorted({word for block in page for word in block.path if word in OTHER}) if random.random() < 0.7 else others
    stray = (here[int(random.integers(len(here)))],) if here and random.random() < 0.3 else ()
    telling = sorted(MAIN)
    named = tuple(telling[int(k)] for k in random.integers(len(telling), size=int(random.integers(1, 4))))
    named = ("article",) if random.random() < 0.4 else ("div", *named)
    leaf, share = LEAVES[int(random.integers(len(LEAVES)))], random.random()
    for k, block in enumerate(page):
        if labels[k] == 1:
            inner = leaf if random.random() < share and block.path[-1] == "p" else block.path[-1:]
            around = tuple(w for word in block.path[:-1] for w in (named if word == "article" else (word,)))
            page = [*page[:k], block._replace(path=(*around, *stray, *inner)), *page[k + 1 :]]
    for _ in range(int(random.integers(0, 4))):
        at = int(random.integers(0, len(page) + 1))
        inside = page[at].path if at < len(page) and labels[at] == 1 and not nameless else ("html", "body")
        path = (*inside, *(["div"] if random.random() < 0.7 else []), others[int(random.integers(len(others)))], *(["p"] if random.random() < 0.5 else []))
        n = int(random.integers(1, 5))
        texts = [page[int(random.integers(len(page)))].text for _ in range(n)]
        if nameless or random.random() < 0.5:  # a few words, as in menus and imprints
            at = at if not nameless else int(random.integers(0, 2)) * len(page)
            texts = [" ".join(text.split(" ")[: int(random.integers(1, 7))]).rstrip(".!?,") or "-" for text in texts]
        put = [Block(text, path, float(random.random() < 0.3)) for text in texts]
        page, labels = page[:at] + put + page[at:], labels[:at] + [0] * n + labels[at:]
    page = [block._replace(path=tuple("div" if word in hidden else word for word in block.path)) for block in page]
    return np.stack([vector(block) for block in page]), np.array(labels, np.float32)


def train(pages: DataFrame, sample: int = 300, most_blocks: int = 80) -> block_labeller.Weights:
    """Fits the network to about `sample` pages, drawn by a hash of their ids.

    Longer pages are learned in runs of at most `most_blocks` blocks; extraction reads pages whole.
    """
    drawn = pages.where("html is not null").select("html", F.xxhash64("page_id").alias("draw")).orderBy("draw", "html").limit(sample).collect()
    random = np.random.default_rng(0)
    cut = [found[at : at + most_blocks] for row in drawn for found in [blocks(row.html)] for at in range(0, len(found), most_blocks)]
    made = [_varied(page, random) for page in cut for _ in range(5)]
    if not made:
        return block_labeller.initial(PATH_CELLS + WORD_CELLS + 3)
    return block_labeller.train([x for x, _ in made], [y for _, y in made])


def extract(pages: DataFrame, weights: block_labeller.Weights) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Blocks labelled as main text are joined in page order by two line breaks. A null or empty
    page, and one without main text, gives empty text. Other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(weights))
    names = ["page_id", "url", "text", "n_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = block_labeller.Weights(*shared.value)
        cell = remembered_cells()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [blocks(page.as_py() or "") for page in part.column("html")]
                texts = [""] * len(found)
                order = sorted((k for k in range(len(found)) if found[k]), key=lambda k: len(found[k]))
                for at in range(0, len(order), 64):  # pages of like length run together
                    group = order[at : at + 64]
                    x, mask = block_labeller.padded([np.stack([vector(b, cell) for b in found[k]]) for k in group])
                    main = block_labeller.predict(weights, x, mask) > 0.5
                    for column, k in enumerate(group):
                        texts[k] = "\n\n".join(b.text for b, is_main in zip(found[k], main[:, column], strict=False) if is_main)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names)

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")
