"""Extract the main text of web pages.

Following Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), a page is modelled as a
flat sequence of text blocks. A decision tree classifies each block using its word count and link density and those
of its two neighbours. A heading flag and the markup zone are also used, because a long reader comment is otherwise
indistinguishable from an article paragraph.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from importlib.resources import files
from itertools import compress, groupby

import numpy as np
from pyspark.sql import DataFrame

from marketloom.llm.batches import add_text_columns, lengths_to_offsets
from marketloom.llm.decision_tree import DecisionTree
from marketloom.llm.documents import bounded_sample
from marketloom.llm.html_blocks import TextBlock, Zone, extract_text_blocks

FEATURES = (
    "zone",
    "link_density",
    "n_words",
    "is_heading",
    "next_link_density",
    "next_n_words",
    "previous_link_density",
    "previous_n_words",
)


def extract_main_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """Add ``text``, the main blocks of ``html`` joined by newlines, and the counts ``n_blocks`` and ``n_kept``.

    If ``tree`` is omitted, one is trained on the labelled blocks bundled with the library. Null, empty and
    boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis. Only ``html`` is
    read, always in full, so ids and duplicate rows do not affect the result.
    """
    tree = tree or get_default_tree()

    def extract_batch(htmls: Sequence[str]) -> tuple[list, ...]:
        blocks = [extract_text_blocks(html) for html in htmls]
        block_counts = [len(page) for page in blocks]
        predictions = np.split(
            tree.predict(np.concatenate(list(map(block_features, blocks)))),
            lengths_to_offsets(block_counts)[1:-1],
        )
        main_texts = [
            [block.text for block in compress(page, is_main)]
            for page, is_main in zip(blocks, predictions)
        ]
        return (
            ["\n".join(texts) for texts in main_texts],
            block_counts,
            [len(texts) for texts in main_texts],
        )

    return add_text_columns(
        pages, "html", extract_batch, "text string, n_blocks long, n_kept long"
    )


def block_features(page: Sequence[TextBlock]) -> np.ndarray:
    """Return one row of ``FEATURES`` per block. Neighbour features are zero-padded at the page boundaries."""
    features = np.zeros((len(page), len(FEATURES)))
    if page:
        features[:, :4] = [
            (block.zone, block.link_density, block.n_words, block.is_heading)
            for block in page
        ]
        features[:-1, 4:6], features[1:, 6:8] = features[1:, 1:3], features[:-1, 1:3]
    return features


def get_default_tree() -> DecisionTree:
    """Fit a tree on ``labelled_blocks.csv``, which lists the blocks of synthetic pages with common layouts."""
    reader = csv.DictReader(
        files(__package__).joinpath("labelled_blocks.csv").read_text().splitlines()
    )
    pages = [list(rows) for _, rows in groupby(reader, lambda row: row["page"])]

    def parse_block(row: dict[str, str]) -> TextBlock:
        zone = Zone[row["zone"].upper()]
        return TextBlock(
            row["part"],
            int(row["words"]),
            float(row["link_density"]),
            row["heading"] == "1",
            zone,
        )

    return _fit_tree(
        [list(map(parse_block, rows)) for rows in pages],
        (row["main"] == "1" for rows in pages for row in rows),
    )


def fit_block_tree(labelled_pages: DataFrame, max_pages: int = 500) -> DecisionTree:
    """Fit a custom tree on at most ``max_pages`` rows, each with ``html`` and its expected ``text``."""
    sample = bounded_sample(
        labelled_pages.select("html", "text").dropna(), max_pages
    ).collect()
    pages = [extract_text_blocks(html) for html, _ in sample]
    expected_lines = [set(text.split("\n")) for _, text in sample]
    return _fit_tree(
        pages,
        (
            block.text in lines
            for page, lines in zip(pages, expected_lines)
            for block in page
        ),
    )


def _fit_tree(
    pages: Sequence[Sequence[TextBlock]], labels: Iterable[bool]
) -> DecisionTree:
    features = np.concatenate([block_features(page) for page in [[], *pages]])
    return DecisionTree.fit_stratified(
        features, np.fromiter(labels, bool), stratum=FEATURES.index("zone")
    )
