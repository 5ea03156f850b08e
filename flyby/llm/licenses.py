"""Licence detection using a positional inverted index of rare words.

For each template, only the words with the highest inverse document frequency (IDF) in the corpus are indexed: two more
than a match may omit. Every match therefore hits at least two postings, while ordinary text hits very few. Each hit
implies a start position for its template. Where hits agree on that position, the candidate is verified against the
mandatory phrases and the coverage threshold. Frequencies only affect the number of candidates, never the results.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.llm.batches import iter_word_chunks
from flyby.llm.columns import utf8_bytes
from flyby.llm.license_templates import TEMPLATES, Template

MIN_COVERAGE = 0.8
SLACK_WORDS = 8

# Lowercases A to Z and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MANDATORY_PHRASE_PATTERN = re.compile(r"\{([^}]*)\}")
_UNKNOWN_WORD_ID = -1
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each text for licence statements, adding or replacing the ``n_words`` and ``matches`` columns.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A template matches at each
    occurrence of its first mandatory phrase if the surrounding window, up to ``SLACK_WORDS`` beyond the template's
    span, contains its other mandatory phrases and at least ``min_coverage`` of its words in order. Each match has that
    phrase's ``start`` (a zero-based word offset), the ``template`` name, its ``label`` and a ``score`` (coverage times
    weight). Matches are sorted by start, then template name.

    Null texts are treated as empty. Each row's result depends only on its text, so duplicate rows get the same result.
    Empty input produces an empty result.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = {word for template in templates for word in _words(template.text)}
    frequencies = dict.fromkeys(vocabulary, 0) | document_frequencies(
        docs, text_col, vocabulary
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        RareWordIndex(templates, frequencies, min_coverage)
    )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_index.value.scan(text.as_py()) for text in texts], _FINDINGS_TYPE
        )

    findings = find_licenses(utf8_bytes(text_col))
    return docs.withColumns({name: findings[name] for name in _FINDINGS_TYPE.names})


def document_frequencies(
    docs: DataFrame, text_col: str, vocabulary: set[bytes]
) -> dict[bytes, int]:
    """Count the documents containing each vocabulary word. Words that never occur are omitted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(
                    set().union(
                        *map(
                            vocabulary.intersection,
                            iter_word_chunks(text.as_py().translate(_CASE_FOLD_TABLE)),
                        )
                    )
                )
        if counts:
            yield pa.record_batch(
                {"word": list(counts), "texts": list(counts.values())}
            )

    partial_counts = docs.select(utf8_bytes(text_col).alias("text")).mapInArrow(
        count_partition, "word binary, texts bigint"
    )
    return {
        bytes(word): doc_count
        for word, doc_count in partial_counts.groupBy("word").sum("texts").collect()
    }


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs.

    ``lead`` is the number of words before the first mandatory phrase. ``spare`` is how many words a match may omit.
    """

    template: Template
    words: list[int]
    phrases: list[list[int]]
    lead: int
    spare: int

    @classmethod
    def compile(
        cls, template: Template, word_to_id: Mapping[bytes, int], min_coverage: float
    ) -> _CompiledTemplate:
        texts = [template.text, *_MANDATORY_PHRASE_PATTERN.findall(template.text)]
        word_ids, *phrases = (
            [word_to_id[word] for word in _words(text)] for text in texts
        )
        if not phrases or not all(phrases):
            raise ValueError(
                f"the template {template.name} needs mandatory phrases of at least one word"
            )
        prefix_length = len(_words(template.text.partition("{")[0]))
        return cls(
            template,
            word_ids,
            phrases,
            prefix_length,
            len(word_ids) - math.ceil(round(len(word_ids) * min_coverage, 9)),
        )

    def matches(
        self, word_ids: np.ndarray, implied_starts: np.ndarray
    ) -> Iterator[tuple[int, str, str, float]]:
        """Yield verified matches in ``word_ids``, given the sorted template start positions implied by index hits."""
        tolerance = SLACK_WORDS + self.spare
        min_hits = min(2, len(self.words))
        if len(implied_starts) < min_hits:
            return
        candidate_starts = _find_phrase_starts(word_ids, self.phrases[0]) - self.lead
        hit_counts = implied_starts.searchsorted(
            candidate_starts + tolerance, side="right"
        ) - implied_starts.searchsorted(candidate_starts - tolerance)
        for start in candidate_starts[hit_counts >= min_hits].tolist():
            window = word_ids[
                max(start - SLACK_WORDS, 0) : start + len(self.words) + SLACK_WORDS
            ]
            if all(
                len(_find_phrase_starts(window, phrase)) for phrase in self.phrases[1:]
            ):
                num_matched = _lcs_length(self.words, window.tolist())
                if num_matched >= len(self.words) - self.spare:
                    score = self.template.weight * num_matched / len(self.words)
                    yield start + self.lead, self.template.name, self.template.label, score


class RareWordIndex:
    """A positional inverted index of each template's rarest words. Word IDs are assigned in descending IDF order."""

    def __init__(
        self,
        templates: Sequence[Template],
        frequencies: Mapping[bytes, int],
        min_coverage: float,
    ):
        words_by_idf = sorted(frequencies, key=lambda word: (frequencies[word], word))
        self._numbers = {word: word_id for word_id, word in enumerate(words_by_idf)}
        self._rules = [
            _CompiledTemplate.compile(template, self._numbers, min_coverage)
            for template in templates
        ]
        self._postings = defaultdict(list)
        for rule_index, rule in enumerate(self._rules):
            for word_id, position in sorted(zip(rule.words, range(len(rule.words))))[
                : rule.spare + 2
            ]:
                self._postings[word_id].append((rule_index, position))
        self._is_indexed = np.array(
            [
                word_id in self._postings
                for word_id in [*self._numbers.values(), _UNKNOWN_WORD_ID]
            ]
        )

    def indexed_words(self) -> set[bytes]:
        return {
            word for word, word_id in self._numbers.items() if self._is_indexed[word_id]
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, str, float]]]:
        """Return the text's word count and its template matches."""
        chunks = iter_word_chunks(text.translate(_CASE_FOLD_TABLE))
        encoded_chunks = (
            map(self._numbers.get, chunk, repeat(_UNKNOWN_WORD_ID)) for chunk in chunks
        )
        word_ids = np.concatenate(
            [np.fromiter(chunk, np.int32) for chunk in encoded_chunks]
        )
        hits = np.flatnonzero(self._is_indexed[word_ids])
        implied_starts = defaultdict(list)
        for word_id in set(word_ids[hits].tolist()):
            text_positions = hits[word_ids[hits] == word_id]
            for rule_index, template_position in self._postings[word_id]:
                implied_starts[rule_index].append(text_positions - template_position)
        matches_per_rule = (
            self._rules[rule_index].matches(word_ids, np.sort(np.concatenate(starts)))
            for rule_index, starts in implied_starts.items()
        )
        return len(word_ids), sorted(
            match for matches in matches_per_rule for match in matches
        )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_CASE_FOLD_TABLE).split()


def _find_phrase_starts(word_ids: np.ndarray, phrase: Sequence[int]) -> np.ndarray:
    starts = np.flatnonzero(
        word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase[1:], start=1):
        starts = starts[word_ids[starts + offset] == word_id]
    return starts


def _lcs_length(template: Sequence[int], word_ids: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row stored in one integer (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word_id in enumerate(template):
        position_masks[word_id] |= 1 << position
    row = full_mask = (1 << len(template)) - 1
    for word_id in word_ids:
        matched = row & position_masks.get(word_id, 0)
        row = (row + matched | row - matched) & full_mask
    return len(template) - row.bit_count()
