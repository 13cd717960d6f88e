"""Extract the main text of web pages by labelling blocks with a linear-chain CRF."""

from functools import partial
from itertools import batched, compress

import numpy as np
from pyspark.sql import Column, DataFrame

from stockflow.llm.block_features import FEATURES, build_block_lattice
from stockflow.llm.crf import ConditionalRandomField
from stockflow.llm.dom_blocks import parse_page
from stockflow.llm.tasks import ColumnOrName, collect_sample, map_texts

CONTENT, FURNITURE = 0, 1
_PAGES_PER_BATCH = 24


def extract_main_text(html: ColumnOrName, field: ConditionalRandomField) -> Column:
    """Return the blocks of each full page that Viterbi decoding labels as content, space-separated.

    Scripts, styles, comments and markup are excluded. Malformed HTML is parsed best-effort. A page
    that is null, empty or has no content gives an empty string. Duplicate rows get identical text,
    and empty input gives empty output. Ties are broken in favour of content. Time and memory are
    linear in page size, regardless of length or nesting depth.
    """
    return map_texts(html, partial(_extract_batch, field), "string")


def fit_block_model(
    examples_df: DataFrame, max_examples: int = 2_000
) -> ConditionalRandomField:
    """Fit a CRF on at most ``max_examples`` rows of ``html`` and their ``content`` block texts.

    Rows with nulls are skipped. With no examples, the model labels every block as content.
    """
    rows = collect_sample(examples_df.select("html", "content").dropna(), max_examples)
    batches = []
    for batch in batched(rows, _PAGES_PER_BATCH):
        pages = [parse_page(row.html) for row in batch]
        labels = [
            CONTENT if text in content_texts else FURNITURE
            for page, content_texts in zip(pages, (set(row.content) for row in batch))
            for _, text, _ in page.blocks
        ]
        batches.append((build_block_lattice(pages), np.array(labels, int)))
    return ConditionalRandomField.fit(batches, FEATURES, labels=2, decay=0.03)


def _extract_batch(field: ConditionalRandomField, sources: list[str]) -> list[str]:
    pages = [parse_page(html) for html in sources]
    lattice = build_block_lattice(pages)
    _, _, labels = field.decode(lattice)
    return [
        " ".join(compress((text for _, text, _ in page.blocks), page_labels == CONTENT))
        for page, page_labels in zip(pages, np.split(labels, lattice.bounds[1:-1]))
    ]
