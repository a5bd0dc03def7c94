"""PII detection and redaction using pattern matching supplemented by a semi-Markov CRF."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline_outer, length, when, xxhash64

from tierline.llm.batches import chunked_udf, slice_by_weight, sanitize_text
from tierline.llm.joins import sample_ids
from tierline.llm.pii_examples import MAX_EXAMPLE_LENGTH, annotate
from tierline.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tierline.llm.pii_segments import (
    NUM_FEATURES,
    MAX_ENTITY_TOKENS,
    Segments,
    passages,
)
from tierline.llm.semi_markov import Lattice, SemiMarkovCRF

_SPAN_SCHEMA = "kind string, start long, end long"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_CHARS_PER_BATCH = 100_000


@dataclass(frozen=True)
class Tagger:
    field: SemiMarkovCRF

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text as structs of ``kind``, ``start``, ``end`` and ``by_pattern``.

        Spans are sorted by start offset, then in ``KINDS`` order. All pattern matches are included, even where
        kinds overlap; the model adds spans that no match covers. A null or empty text has no spans.
        """
        return chunked_udf(
            self._spans, f"array<struct<{_SPAN_SCHEMA}, by_pattern boolean>>"
        )(sanitize_text(text))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans are merged into one placeholder. Null texts stay null, and ``n_chars`` is
        recomputed if the column exists.
        """
        redacted_text = chunked_udf(self._redact, "string")(sanitize_text("text"))
        df = documents.withColumn("text", when(col("text").isNotNull(), redacted_text))
        if "n_chars" not in df.columns:
            return df
        return df.withColumn(
            "n_chars",
            coalesce(length("text").cast(df.schema["n_chars"].dataType), "n_chars"),
        )

    def find(self, texts: Sequence[str]) -> list[list[tuple[Span, bool]]]:
        """Return a sorted list of ``(span, by_pattern)`` pairs for each text."""
        spans_by_text = [
            [(span, True) for span in find_pattern_spans(text)] for text in texts
        ]
        for text_idx, span in self._predict(texts):
            spans_by_text[text_idx].append((span, False))
        return [
            _filter_and_sort_spans(spans) if spans else spans for spans in spans_by_text
        ]

    def _predict(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        passage_ranges = [
            (text_idx, *bounds)
            for text_idx, text in enumerate(texts)
            for bounds in passages(text)
        ]
        for batch_slice in slice_by_weight(
            [end - start for _, start, end in passage_ranges], _CHARS_PER_BATCH
        ):
            segments = Segments(
                [
                    texts[text_idx][start:end]
                    for text_idx, start, end in passage_ranges[batch_slice]
                ]
            )
            for first_token, last_token, kind_idx in self.field.decode(
                segments.lattice
            ):
                passage_idx, start, end = segments.locate(first_token, last_token)
                text_idx, offset, _ = passage_ranges[batch_slice.start + passage_idx]
                yield text_idx, Span(KINDS[kind_idx], offset + start, offset + end)

    def _spans(self, texts: pa.Array) -> pa.ListArray:
        rows = [
            [(*span, by_pattern) for span, by_pattern in spans]
            for spans in self.find(texts.to_pylist())
        ]
        return pa.array(
            rows, pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))
        )

    def _redact(self, texts: pa.Array) -> pa.StringArray:
        texts, redacted_texts = texts.to_pylist(), []
        for text, spans in zip(texts, self.find(texts)):
            parts, cursor = [], 0
            for span, _ in spans:
                if span.start >= cursor:
                    parts += text[cursor : span.start], f"[{span.kind.upper()}]"
                cursor = max(cursor, span.end)
            redacted_texts.append("".join([*parts, text[cursor:]]))
        return pa.array(redacted_texts, pa.string())


@dataclass(frozen=True)
class TaggerTrainer:
    """Trains a ``Tagger`` on up to ``max_examples`` short passages sampled from up to ``max_documents`` documents."""

    max_documents: int = 1_500
    max_examples: int = 4_000
    examples_per_step: int = 50
    epochs: int = 4
    rate: float = 0.5

    def examples(self, documents: DataFrame) -> DataFrame:
        """Build examples (``text``, ``spans``) from unlabelled documents. Hand-labelled examples can be added."""

        def annotate_batch(texts: pa.Array) -> pa.ListArray:
            example_type = pa.struct(
                [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
            )
            return pa.array(
                [list(annotate(text)) for text in texts.to_pylist()],
                pa.list_(example_type),
            )

        sample_df = documents.join(
            sample_ids(documents.select("doc_id"), self.max_documents),
            "doc_id",
            "left_semi",
        )
        annotate_udf = chunked_udf(
            annotate_batch,
            f"array<struct<text string, spans array<struct<{_SPAN_SCHEMA}>>>>",
        )
        return sample_df.select(inline_outer(annotate_udf(sanitize_text("text"))))

    def fit(self, examples: DataFrame) -> Tagger:
        """Train on passages of up to ``MAX_EXAMPLE_LENGTH`` code points. With none, the tagger uses only patterns."""
        valid_df = (
            examples.select("text", "spans")
            .filter(length("text") <= MAX_EXAMPLE_LENGTH)
            .distinct()
        )
        rows = (
            valid_df.orderBy(xxhash64("text"), "spans")
            .limit(self.max_examples)
            .toArrow()
            .to_pylist()
        )
        batch_size = self.examples_per_step
        crf = SemiMarkovCRF.blank(NUM_FEATURES, len(KINDS), MAX_ENTITY_TOKENS)
        crf.fit(
            [
                _build_labelled_lattice(rows[i : i + batch_size])
                for i in range(0, len(rows), batch_size)
            ],
            self.epochs,
            self.rate,
        )
        return Tagger(crf)

    def fit_unlabelled(self, documents: DataFrame) -> Tagger:
        return self.fit(self.examples(documents))


def _build_labelled_lattice(examples: list[dict]) -> tuple[Lattice, np.ndarray]:
    """Build the examples' lattice and candidate labels. Spans that match no candidate count as non-entities."""
    segments = Segments([example["text"] for example in examples])
    gold_labels = {}
    for offset, example in zip(segments.origins.tolist(), examples):
        prev_end = 0
        for kind, start, end in sorted(
            (Span(**span) for span in example["spans"] or ()),
            key=lambda span: span.start,
        ):
            if start >= prev_end:
                gold_labels[offset + start, offset + end], prev_end = (
                    KINDS.index(kind) + 1,
                    end,
                )
    lattice = segments.lattice
    candidate_bounds = zip(
        segments.starts[lattice.lasts - lattice.lengths + 1].tolist(),
        segments.ends[lattice.lasts].tolist(),
    )
    return lattice, np.array(
        [gold_labels.get(bounds, 0) for bounds in candidate_bounds], int
    )


def _filter_and_sort_spans(spans: list[tuple[Span, bool]]) -> list[tuple[Span, bool]]:
    """Drop predictions contained in a pattern match and sort the remaining spans by start and kind."""
    filtered_spans, max_end = [], 0
    for span, by_pattern in sorted(
        spans, key=lambda pair: (pair[0].start, not pair[1])
    ):
        if by_pattern or span.end > max_end:
            filtered_spans.append((span, by_pattern))
            max_end = max(max_end, span.end)
    return sorted(
        filtered_spans,
        key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end),
    )
