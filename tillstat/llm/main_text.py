"""The main text of web pages, found by a graphical model on the page's tree.

Every block element is either content or not.  What speaks for content are the element's name, the
words of its class, id and role, and the amount of text and links in it; how often content lies in content,
and other parts in other parts, ties each element to its parent.  Messages from the leaves to the root and back
give the exact probability of each element.  The weights are fitted to labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstat.llm.page_tree import Block, parse
from tillstat.llm.words import by_bytes

STEPS = 200
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def features(block: Block, parent: Block | None) -> list[str]:
    chars, linked = block.subtree
    own = sum(len(t) for _, t in block.texts)
    found = {
        f"tag {block.tag}",
        f"parent {parent.tag if parent else ''}",
        f"text {min(own, 2000).bit_length()}",
        f"subtree {min(chars, 8000).bit_length()}",
        f"links {4 * linked // max(chars, 1)}",
    }
    found.update(f"name {word.lower()}" for key in ("class", "id", "role") for word in _NAME.findall(block.names.get(key, "")))
    return sorted(found)


@dataclass
class Forest:
    """Trees side by side, as arrays over their nodes."""

    parent: np.ndarray
    levels: list[np.ndarray]  # nodes by depth, roots first
    node: np.ndarray  # of each feature
    feature: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]], places: dict[str, int]) -> Forest:
        parent, depth, node, feature = [], [], [], []
        for blocks in pages:
            first = len(parent)
            for block in blocks:
                root = block.parent < 0
                found = [places[f] for f in features(block, None if root else blocks[block.parent]) if f in places]
                node += [len(parent)] * len(found)
                feature += found
                depth.append(0 if root else depth[first + block.parent] + 1)
                parent.append(-1 if root else first + block.parent)
        depth = np.array(depth)
        return cls(np.array(parent), [np.flatnonzero(depth == d) for d in range(depth.max() + 1)], np.array(node, dtype=np.int64), np.array(feature, dtype=np.int64))


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(a, axis=axis)


@dataclass
class TreeModel:
    places: dict[str, int]
    weights: np.ndarray
    ties: np.ndarray  # by label of the parent, label of the child

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """The probability of content for each node, and the expected number of ties of each kind."""
        n = len(forest.parent)
        inward = np.zeros((n, 2))
        inward[:, 1] = np.bincount(forest.node, self.weights[forest.feature], n)
        upward = np.zeros((n, 2))
        for nodes in reversed(forest.levels[1:]):
            upward[nodes] = _log_sum(self.ties[None] + inward[nodes][:, None, :], 2)
            np.add.at(inward, forest.parent[nodes], upward[nodes])
        belief, ties = inward.copy(), np.zeros((2, 2))
        for nodes in forest.levels[1:]:
            others = belief[forest.parent[nodes]] - upward[nodes]
            both = others[:, :, None] + self.ties[None] + inward[nodes][:, None, :]
            belief[nodes] = _log_sum(both, 1)
            ties += np.exp(both - _log_sum(_log_sum(both, 2), 1)[:, None, None]).sum(axis=0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), ties


def _labels(blocks: list[Block]) -> list[int]:
    labels = []
    for block in blocks:
        part = block.names.get("data-part")
        labels.append(int(part == "content") if part else labels[block.parent] if block.parent >= 0 else 0)
    return labels


def train(labelled_pages: list[str]) -> TreeModel:
    """Fit to pages whose elements carry data-part="content" or another part's name, which holds for all inside.

    Gradient ascent on the likelihood of the labels, whose gradient the messages give exactly.
    """
    pages = [parse(page) for page in labelled_pages]
    counts = Counter(f for blocks in pages for b in blocks for f in features(b, blocks[b.parent] if b.parent >= 0 else None))
    places = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3))}
    forest = Forest.of(pages, places)
    labels = np.array([label for blocks in pages for label in _labels(blocks)], dtype=float)
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parent[child]].astype(int), labels[child].astype(int)), 1)
    model = TreeModel(places, np.zeros(len(places)), np.zeros((2, 2)))
    slopes = [np.full(len(places), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(STEPS):
        belief, ties = model.beliefs(forest)
        steps = [np.bincount(forest.feature, (labels - belief)[forest.node], len(places)) / len(pages) - 1e-3 * model.weights, (seen - ties) / len(pages) - 1e-3 * model.ties]
        for k, step in enumerate(steps):
            slopes[k] += step**2
        model.weights += 0.3 * steps[0] / np.sqrt(slopes[0])
        model.ties += 0.3 * steps[1] / np.sqrt(slopes[1])
    return model


def main_texts(pages: list[str], model: TreeModel) -> list[str]:
    trees = [parse(page) for page in pages]
    belief, _ = model.beliefs(Forest.of(trees, model.places))
    found, first = [], 0
    for blocks in trees:
        texts = sorted(t for block, p in zip(blocks, belief[first : first + len(blocks)]) if p >= 0.5 for t in block.texts)
        found.append("\n\n".join(text for _, text in texts))
        first += len(blocks)
    return found


def extract_main_text(pages: DataFrame, model: TreeModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with the main text, blocks separated by an empty line; a column of that name is replaced.

    Null and empty pages, and pages without content, have an empty text.
    """

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text for group in by_bytes(batch.to_pylist()) for text in main_texts(group, model)], pa.string())

    return pages.withColumn(text_col, F.arrow_udf(texts, "string")(F.col(html_col)))
