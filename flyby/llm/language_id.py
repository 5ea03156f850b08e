"""Language identification with prediction by partial matching (Cleary and Witten, 1984; escape method C, Moffat, 1990).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after an
escape from each longer context, whose observed bytes are then excluded. Counts are frozen after training, so a text's
code length is a sum over its bytes. The predicted language is the one with the shortest code length.

A byte n-gram is packed into one integer: a sentinel 1 followed by its bytes. Dropping the last byte gives its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    nullif,
    regexp_like,
    when,
)

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.llm.batches import START_MARKER, flatten_bytes
from flyby.llm.columns import utf8_bytes
from flyby.llm.groups import lookup_join
from flyby.sources.scratch import temporarily_materialize

UNDETERMINED = "und"
ORDER = 3
MAX_ORDER = 6
MAX_NODES = 4_000_000
MIN_SCORE = 0.65

WINDOW_BYTES = 1_200_000
# Code lengths are fixed-point integers in units of this many bits, so their sums do not depend on batching.
COST_UNIT_BITS = 2.0**-24

_NODE_SCHEMA = pa.schema(
    {"lang": pa.string(), "string": pa.int64(), "count": pa.int64()}
)


@dataclass(frozen=True)
class ContextTree:
    """One language's model: the coding cost of each observed n-gram's last byte and the escape cost of each context."""

    strings: np.ndarray
    counts: np.ndarray
    string_costs: np.ndarray
    contexts: np.ndarray
    escape_costs: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from n-gram counts. ``ngrams`` must be sorted ascending and include all of their suffixes.

        An escape always excludes the same bytes from the next shorter context, so the saving is included in its cost.
        Likewise, the escape cost of the empty context includes the cost of choosing among the unseen bytes.
        """
        contexts, context_indices, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts) + distinct_counts
        has_context = ngrams >= 1 << 16
        backoff_counts = counts[
            ngrams.searchsorted(_drop_first_byte(ngrams[has_context]))
        ]
        excluded_counts = np.bincount(
            context_indices[has_context], backoff_counts, len(contexts)
        )
        backoff_totals = context_totals[
            contexts.searchsorted(_drop_first_byte(contexts[1:]))
        ]
        exclusion_factors = np.append(
            256 - distinct_counts[0], 1 - excluded_counts[1:] / backoff_totals
        )
        return cls(
            ngrams,
            counts,
            _coding_cost(context_totals[context_indices] / counts),
            contexts,
            _coding_cost(context_totals / distinct_counts * exclusion_factors),
        )

    def costs(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of the last byte of each n-gram of ``order + 1`` bytes."""
        total = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _suffix(ngrams[pending], length)
            seen, cost = _look_up(self.strings, self.string_costs, suffixes)
            total[pending] += cost
            pending = pending[~seen]
            total[pending] += _look_up(
                self.contexts, self.escape_costs, suffixes[~seen] >> 8
            )[1]
        return total


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all trained languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = ORDER,
        max_nodes: int = MAX_NODES,
    ) -> LanguageModel:
        """Train a model with contexts of up to ``order`` bytes on all rows that have a language label and a text.

        ``max_nodes`` limits the size of the model, which is broadcast. Each language and n-gram length gets an equal
        budget of k nodes, and n-grams whose count is below 1 / k of that language's byte count are pruned. Duplicate
        rows are counted separately.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        limit_arrow_batch_size(docs.sparkSession)
        labelled = docs.select(
            col(lang_col).cast("string").alias("lang"),
            utf8_bytes(text_col).alias("text"),
        )
        with temporarily_materialize(
            _count_ngrams(labelled.filter(isnotnull("lang")), order), "contexts"
        ) as counts:
            byte_totals = (
                counts.filter(col("string") < 1 << 16)
                .groupBy("lang")
                .agg(F.sum("count").alias("bytes"))
            )
            with temporarily_materialize(byte_totals, "languages") as languages:
                node_budget = max_nodes / (max(languages.count(), 1) * (order + 1))
                counts_with_totals = lookup_join(counts, languages, ["lang"], "string")
                return cls._from_nodes(
                    counts_with_totals.filter(
                        col("count") * node_budget >= col("bytes")
                    ),
                    order,
                )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the n-gram counts to a new Parquet directory so the model can be reused on unlabelled corpora."""
        batches = [
            pa.record_batch(
                [pa.repeat(lang, len(tree.strings)), tree.strings, tree.counts],
                schema=_NODE_SCHEMA,
            )
            for lang, tree in self.trees.items()
        ]
        nodes = spark.createDataFrame(pa.Table.from_batches(batches, _NODE_SCHEMA))
        nodes.withColumn("order", lit(self.order)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`. It produces exactly the same code lengths as the original."""
        nodes = spark.read.parquet(path)
        return cls._from_nodes(nodes, nodes.agg(F.max("order")).first()[0] or ORDER)

    @classmethod
    def _from_nodes(cls, pruned_nodes: DataFrame, order: int) -> LanguageModel:
        nodes = pruned_nodes.select(*_NODE_SCHEMA.names).toArrow().sort_by("string")
        trees = {}
        for lang in sorted(nodes["lang"].unique().to_pylist()):
            lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang))
            trees[lang] = ContextTree.from_counts(
                lang_nodes["string"].to_numpy(), lang_nodes["count"].to_numpy()
            )
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per binary text and one column per language."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, offsets in _iter_context_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            rows_in_window = np.flatnonzero(np.diff(offsets))
            for lang_index, tree in enumerate(self.trees.values()):
                costs = tree.costs(unique_ngrams, self.order) * _ends_in_text(
                    unique_ngrams
                )
                totals[rows_in_window, lang_index] += np.add.reduceat(
                    costs[indices], offsets[rows_in_window]
                )
        return totals * COST_UNIT_BITS

    def choose(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` for each binary text, with its ``score`` and ``bits``. Null texts are undetermined."""
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        lang = pa.array([*self.trees, UNDETERMINED]).take(
            np.where(is_scorable, bits.argmin(axis=1), len(self.trees))
        )
        score = is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [lang, score, pa.array(min_bits, mask=~is_scorable)],
            ["lang", "score", "bits"],
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its ``score`` and ``bits`` (the whole text's code length in that language).

    The score is the language's posterior probability under a uniform prior. Ties are broken by language name. Texts
    that are null or contain no letters get ``und``, a score of 0 and null bits, as do all texts if the model has no
    languages. Rows are classified independently, so duplicate rows and empty input need no special handling.
    """
    prediction = _predict_language(docs, model, text_col)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "bits": prediction["bits"],
        }
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`identify_language` finds a language scoring at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.trees:
        return docs.filter(_has_letter(text_col))
    return docs.filter(
        nullif(_predict_language(docs, model, text_col)["score"], lit(0.0)) >= min_score
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double, bits double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.choose(texts)

    return predict_batch(when(_has_letter(text_col), utf8_bytes(text_col)))


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams of up to ``order + 1`` bytes per language. Shorter n-grams are derived from the longest ones."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _ in _iter_context_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams[_ends_in_text(ngrams)]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "string": unique_ngrams,
                            "count": counts,
                        }
                    )

    total_count = F.sum("count").alias("count")
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, string bigint, count bigint"
    )
    longest_ngrams = partial_counts.groupBy("lang", "string").agg(total_count)
    suffixes = array(
        *(_suffix(col("string"), length) for length in range(1, order + 2))
    )
    return (
        longest_ngrams.withColumn("string", explode(suffixes))
        .groupBy("lang", "string")
        .agg(total_count)
    )


def _iter_context_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's packed n-grams (every byte with its context) and the text offsets within that window."""
    data, offsets = flatten_bytes(texts, START_MARKER * order)
    for start in range(order, len(data), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, len(data))
        ngrams = np.ones(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        yield ngrams, offsets.clip(start, end) - start


def _ends_in_text(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & 0xFF != START_MARKER[0]


def _suffix[T: (np.ndarray, Column)](ngrams: T, length: int | np.ndarray) -> T:
    return ngrams % 256**length + 256**length


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the first byte of each packed n-gram."""
    lengths = (256 ** np.arange(1, MAX_ORDER + 2)).searchsorted(ngrams, side="right")
    return _suffix(ngrams, lengths - 1)


def _coding_cost(inverse_probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(inverse_probabilities) / COST_UNIT_BITS).astype(np.int64)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys found in the sorted ``keys``, and their values (0 for missing keys)."""
    indices = keys.searchsorted(query_keys).clip(max=len(keys) - 1)
    found = keys[indices] == query_keys
    return found, values[indices] * found
