"""Extract the main text of web pages.

Boosted trees judge every node of a page's block structure, and a decoding over
the tree turns the single judgements into one consistent choice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.boosted_trees import BoostedTrees
from hostlens.llm.common import read_corpus
from hostlens.llm.page_layouts import MAIN_LETTER, example_pages
from hostlens.llm.page_tree import HEADINGS, Forest, PageTree, node_features, read_page

EXAMPLE_PAGES = 2500
_PAGES_AT_ONCE = 500


@cache
def train_extractor(pages: int = EXAMPLE_PAGES) -> BoostedTrees:
    """Learn from generated pages which nodes hold main text, in themselves or below."""
    trees = [read_page(html) for html in example_pages(pages)]
    forest = Forest(trees)
    main = forest.sum_up(np.array([bool(t) and MAIN_LETTER in t for t in forest.text])) > 0
    return BoostedTrees().fit(node_features(trees, forest), main.astype(float))


def choose_nodes(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice in which nothing below a rejected node is kept.

    For each node, compare rejecting its whole branch with keeping it and the
    best choice for each of its children; then follow the decisions down.
    """
    keep, reject = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    rejected, best = forest.sum_up(reject), keep.copy()
    for level in reversed(forest.levels[1:]):
        np.add.at(best, forest.parent[level], np.maximum(best[level], rejected[level]))
    chosen = best > rejected
    for level in forest.levels[1:]:
        chosen[level] &= chosen[forest.parent[level]]
    return chosen


def raise_headings(trees: list[PageTree], forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """A heading is at least as likely as the likeliest paragraph beside it."""
    tags = np.array([tag for t in trees for tag in t.tag])
    leaf = np.array([text is not None for text in forest.text])
    paragraphs = np.flatnonzero(np.isin(tags, ["p", "blockquote", "pre"]) & ~leaf)
    beside = np.full(len(tags), -np.inf)
    np.maximum.at(beside, forest.parent[paragraphs], log_odds[paragraphs])
    headings = np.flatnonzero(np.isin(tags, HEADINGS) & ~leaf)
    raised = log_odds.copy()
    raised[headings] = np.maximum(log_odds[headings], beside[forest.parent[headings]])
    texts = np.flatnonzero(np.isin(tags, HEADINGS) & leaf)
    raised[texts] = np.maximum(log_odds[texts], raised[forest.parent[texts]])
    return raised


def main_texts(extractor: BoostedTrees, trees: list[PageTree]) -> list[str]:
    """The kept text blocks of each page, one to a line."""
    forest = Forest(trees)
    log_odds = extractor.log_odds(node_features(trees, forest))
    chosen = choose_nodes(forest, raise_headings(trees, forest, log_odds))
    blocks: list[list[str]] = [[] for _ in trees]
    for i in np.flatnonzero(chosen):
        if forest.text[i] is not None:
            blocks[forest.page[i]].append(forest.text[i])
    return ["\n".join(b) for b in blocks]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page without menus, headers, footers, adverts, forms or comments.

    Returns `page_id`, `url`, `text` and `n_chars`. Character references are
    decoded, white space in a block is one space, and blocks are joined in page
    order by line feeds. A page without main text, or a null one, gives an
    empty text. Repeated rows are each returned.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_extractor())

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _PAGES_AT_ONCE):
                part = batch.iloc[at : at + _PAGES_AT_ONCE]
                texts = main_texts(shared.value, [read_page(html) for html in part["html"]])
                yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return html.mapInPandas(extracted, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_corpus(spark, root, "pages"))
