"""Main-text extraction: a linear-chain conditional random field over a page's blocks."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.html_blocks import Block, page_blocks
from drivesense.llm.labelled_pages import compose_pages
from drivesense.llm.storage import spare_name, start_run

#: Pages composed to learn from.
TRAINING_PAGES = 400


class BlockModel(NamedTuple):
    """How much each feature speaks for main text, and each pair of labels for neighbours.

    ``steps[same][a][b]``: label a before label b (1: main text), ``same`` if both
    blocks lie in one element.
    """

    weights: dict[str, float]
    steps: list[list[list[float]]]

    def label(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        if not blocks:
            return []
        get, best, back, parent = self.weights.get, (0.0, 0.0), [], None
        for block in blocks:
            own = sum(get(f, 0.0) for f in block.features)
            if parent is None:
                best = (0.0, own)
            else:
                (nn, nm), (mn, mm) = self.steps[block.parent == parent]
                n, m = best
                back.append((n + nn < m + mn, n + nm < m + mm))
                best = (max(n + nn, m + mn), max(n + nm, m + mm) + own)
            parent = block.parent
        labels = [int(best[1] > best[0])]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def learn_block_model(pages: list[tuple[str, list[str]]], rounds: int = 300) -> BlockModel:
    """Fit the field to labelled pages (html, main-text blocks) by maximum likelihood.

    Exact gradients by the forward-backward algorithm on all pages at once, with
    a weak quadratic penalty.
    """
    parsed = [(page_blocks(html), set(main)) for html, main in pages]
    parsed = [x for x in parsed if x[0]]
    names = sorted({f for blocks, _ in parsed for b in blocks for f in b.features})
    column = {f: k for k, f in enumerate(names)}
    n, longest = len(parsed), max(len(blocks) for blocks, _ in parsed)
    x = np.zeros((n, longest, len(names)))
    y, there, same = (np.zeros((n, longest), dtype=int) for _ in range(3))
    for i, (blocks, main) in enumerate(parsed):
        for t, block in enumerate(blocks):
            x[i, t, [column[f] for f in block.features]] = 1
            y[i, t], there[i, t], same[i, t] = block.text in main, 1, t > 0 and block.parent == blocks[t - 1].parent
    weights, steps = np.zeros(len(names)), np.zeros((2, 2, 2))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros((n, longest)), x @ weights], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps[same[:, t]], axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps[same[:, t + 1]] + (score + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None] > 0, onward, 0)
        both = ahead + behind
        chance = np.exp(both[:, :, 1] - np.logaddexp(both[:, :, 0], both[:, :, 1]))
        slope = np.einsum("itf,it->f", x, (y - chance) * there) / n - 1e-3 * weights
        pair = ahead[:, :-1, :, None] + steps[same[:, 1:]] + (score + behind)[:, 1:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(n, -1, 4), axis=2)[:, :, None, None])
        true = np.zeros_like(pair)
        np.put_along_axis(true.reshape(n, -1, 4), (2 * y[:, :-1] + y[:, 1:])[:, :, None], 1, axis=2)
        gap = (true - pair) * there[:, 1:, None, None]
        step_slope = np.stack([gap[same[:, 1:] == k].sum(axis=0) for k in (0, 1)]) / n - 1e-3 * steps
        for values, g, (mean, square) in zip((weights, steps), (slope, step_slope), moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return BlockModel(dict(zip(names, weights.tolist(), strict=True)), steps.tolist())


@functools.cache
def default_model() -> BlockModel:
    """The model learned from composed pages, once in a process."""
    return learn_block_model(compose_pages(TRAINING_PAGES, seed=1))


def main_text(html: str | None, model: BlockModel) -> str:
    """The page's main text: its blocks in page order, two line feeds apart."""
    blocks = page_blocks(html or "")
    return "\n\n".join(b.text for b, main in zip(blocks, model.label(blocks), strict=True) if main)


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, to ``pages``.

    That is the article with its headings, without menus, page headers and
    footers, sidebars, notices, adverts, forms and reader comments. A null or
    empty page, and one without main text, gives an empty text. An existing
    column ``text`` is kept and the new one gets an underscore. Without a
    ``model``, one is learned from composed pages first.
    """
    start_run(pages.sparkSession, "main_text")
    model = model or default_model()

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), model) for x in column], pa.string())

    return pages.withColumn(spare_name(pages.columns, "text"), F.arrow_udf(extract, "string")(F.col("html").cast("string")))
