"""Utilities for text spans, given as zero-based, end-exclusive code point offsets."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.llm.tasks import ColumnOrName, iter_text_chunks


def redact(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans. Nulls are preserved."""
    return _replace(text, spans, lambda span: f"[{span['kind'].upper()}]")


def remove_spans(text: ColumnOrName, spans: Column) -> Column:
    """Remove the spans from the text. Nulls are preserved."""
    return _replace(text, spans, lambda span: "")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _replace(
    text: ColumnOrName, spans: Column, get_replacement: Callable[[Mapping], str]
) -> Column:
    def replace_in_text(original: str, text_spans: Iterable[Mapping]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += original[cursor : span["start"]], get_replacement(span)
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    def replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        output_chunks = [
            pa.array(
                [
                    replace_in_text(original, text_spans or ())
                    for original, text_spans in zip(chunk, span_lists[rows].to_pylist())
                ],
                pa.string(),
                mask=texts[rows].is_null().to_numpy(zero_copy_only=False),
            )
            for rows, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(output_chunks, pa.string()).combine_chunks()

    return F.arrow_udf(replace_spans, "string")(text, spans)
