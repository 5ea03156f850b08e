"""Finding personal data, and the terms that would give it away, in built-in functions only.

Patterns find the protected entities. Masking them is not enough: a name or street that occurs almost only beside one
phone number still identifies it. Following Sánchez and Batet (2016), a term t discloses an entity c to the degree

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c),

the share of the entity's information that the term carries. All probabilities are shares of the corpus's documents.
A term at or above the threshold is generalised to its stem, or removed if the stem discloses as much.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    element_at,
    encode,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from flyby.llm.columns import (
    restore_columns,
    let,
    prefix_scan,
    stash_columns,
    sorted_contains,
)
from flyby.llm.groups import lookup_join, with_group_totals
from flyby.operators.frames import filter_without_pushdown, struct_of
from flyby.sources.scratch import materialize, temporarily_materialize

MAX_DISCLOSURE = 0.9
MIN_DOCUMENTS = 2
STEM_LENGTH = 3

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class EntityKind:
    """A kind of protected entity.

    ``pattern`` finds candidates and ``is_valid`` accepts or drops each. Those with the same ``canonical`` form are one
    entity. ``hint`` is a cheap pattern that every text with a candidate matches.
    """

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_value), lit(0), add
    )
    return when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Look-behinds and possessive repeats do not change what is found. They keep very long runs of letters or digits from
# taking quadratic time or overflowing the stack.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _is_ipv4_address,
    ),
    EntityKind(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", _is_phone_number, _extract_digits
    ),
)


def sanitise(
    docs: DataFrame,
    text_col: str = "text",
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Replace each entity by its kind, as in ``[EMAIL]``, and sanitise the terms that disclose it in the same text.

    Returns every row with all its columns, the text sanitised, and ``spans``, which replaces a column of that name.
    A span has ``start`` and ``end`` (code points of the original text, the end excluded), ``kind`` and
    ``replacement``. Spans are ordered by kind, terms last, then by start; those of different entities may overlap.
    A term must stand with the entity in at least ``min_documents`` documents, since one is no evidence of a tie.

    Texts without an entity, null and empty ones included, are unchanged, have no spans and are not shuffled. Every
    row is a document, repeated ones too. An empty table stays empty.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must be above 0 and at most 1")
    texts = stash_columns(
        docs, original=col(text_col), text=make_valid_utf8(coalesce(text_col, lit("")))
    )
    scanned = texts.withColumn("entities", _find_entities(col("text"), kinds))
    has_entity = coalesce(array_size("entities"), lit(0)) > 0
    holders = (
        filter_without_pushdown(scanned, has_entity)
        .drop("original")
        .withColumn("row", monotonically_increasing_id())
    )
    holders = materialize(holders, "entities")

    disclosing = _find_disclosing_forms(texts, holders, max_disclosure, min_documents)
    spans = concat(
        transform("entities", _build_mask_span),
        _find_term_spans(col("text"), col("entities"), col("forms")),
    )
    marked = holders.join(disclosing, "row", "left").withColumn("spans", spans)
    sanitised = _replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    changed = restore_columns(marked, {text_col: sanitised, "spans": col("spans")})
    unchanged = restore_columns(
        scanned.filter(~has_entity),
        {text_col: col("original"), "spans": array().cast(SPANS_TYPE)},
    )
    return unchanged.union(changed)


def _find_entities(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """The valid matches of all kinds, each with a name for its ``entity``; null if not even a hint matches."""

    def of_kind(kind: EntityKind) -> Column:
        return transform(
            F.filter(
                _find_matches(text, kind.pattern),
                lambda match: kind.is_valid(match["value"]),
            ),
            lambda match: struct_of(
                start=match["start"],
                end=match["end"],
                kind=lit(kind.name),
                entity=concat(lit(f"{kind.name}:"), kind.canonical(match["value"])),
            ),
        )

    any_hint = "|".join(dict.fromkeys(kind.hint for kind in kinds))
    return when(text.rlike(any_hint), concat(*map(of_kind, kinds)))


def _build_mask_span(entity: Column) -> Column:
    label = concat(lit("["), upper(entity["kind"]), lit("]"))
    return struct_of(
        start=entity["start"], end=entity["end"], kind=entity["kind"], replacement=label
    )


def _find_disclosing_forms(
    texts: DataFrame, holders: DataFrame, max_disclosure: float, min_documents: int
) -> DataFrame:
    """A stored table with, per ``row``, the sorted terms and stems (``forms``) that disclose one of its entities."""
    corpus_size = texts.count()
    # A word that touches an entity shows only once the entity is gone.
    plain = _extract_terms_and_stems(col("text"))
    uncovered = _extract_terms_and_stems(_blank_entities(col("text"), col("entities")))
    every_form = texts.select(explode(plain).alias("form")).union(
        holders.select(explode(array_except(uncovered, plain)))
    )
    frequencies = every_form.groupBy("form").agg(count("*").alias("with_form"))
    # The threshold, solved for the number of documents in which term and entity must stand together.
    needed = col("with_form") * F.pow(
        col("with_entity") / max(corpus_size, 1), 1 - max_disclosure
    )

    with ExitStack() as scratch:

        def stored(rows: DataFrame) -> DataFrame:
            return scratch.enter_context(temporarily_materialize(rows, "disclosure"))

        exposures = stored(
            _build_entity_signatures(holders).filter(
                col("with_entity").between(min_documents, corpus_size - 1)
            )
        )
        vocabulary = stored(frequencies.filter(col("with_form") >= min_documents))
        exposed = holders.join(exposures, "row", "left_semi")
        beside = exposed.select(
            "row", explode(array_union(plain, uncovered)).alias("form")
        )
        candidates = lookup_join(beside, vocabulary, ["form"], "row", "inner").join(
            exposures, "row"
        )
        pairs = stored(candidates.filter(needed <= col("with_entity")))
        counted = with_group_totals(
            pairs,
            ["holder_set", "with_entity", "form"],
            "row",
            together=(F.sum, lit(1)),
        )
        disclosing = counted.filter(
            col("together") >= greatest(needed, lit(min_documents))
        )
        return materialize(
            disclosing.groupBy("row").agg(
                sort_array(collect_set("form")).alias("forms")
            ),
            "terms",
        )


def _build_entity_signatures(holders: DataFrame) -> DataFrame:
    """The entities of each ``row``, known by a hash of the set of their holders and by its size, ``with_entity``.

    Entities in the very same documents are disclosed by the same terms. They become one, so a copied directory of
    thousands of addresses is not multiplied by its thousands of words.
    """
    mentions = holders.select(
        "row", explode(array_distinct("entities.entity")).alias("entity")
    )
    totals = {"holder_set": (bit_xor, xxhash64("row")), "with_entity": (F.sum, lit(1))}
    return (
        with_group_totals(mentions, ["entity"], "row", **totals)
        .drop("entity")
        .distinct()
    )


def _extract_terms_and_stems(text: Column) -> Column:
    """The distinct terms of a text, in lower case, and their stems."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0))
    return let(
        terms,
        lambda distinct: concat(distinct, array_distinct(transform(distinct, _stem))),
    )


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _find_term_spans(text: Column, entities: Column, forms: Column) -> Column:
    """A span for each disclosing term outside the entities."""

    def span(word: Column) -> Column:
        stem = _stem(lower(word["value"]))
        stem_is_safe = (F.length(word["value"]) > STEM_LENGTH) & ~sorted_contains(
            forms, stem
        )
        replacement = when(stem_is_safe, stem).otherwise(REDACTION_PLACEHOLDER)
        return struct_of(
            start=word["start"],
            end=word["end"],
            kind=lit(TERM_KIND),
            replacement=replacement,
        )

    words = let(
        _blank_entities(text, entities), lambda rest: _find_matches(rest, _WORD_PATTERN)
    )
    spans = transform(
        F.filter(words, lambda word: sorted_contains(forms, lower(word["value"]))), span
    )
    return when(forms.isNotNull(), spans).otherwise(array().cast(SPANS_TYPE))


def _blank_entities(text: Column, entities: Column) -> Column:
    return _replace_spans(text, entities, lambda _, length: repeat(lit(" "), length))


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of each match, placed by adding up the matches and the gaps before them."""

    def placed(values: Column) -> Column:
        gaps = F.slice(
            split(when(size(values) > 0, text).otherwise(""), pattern), 1, size(values)
        )
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct_of(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """The text with each span replaced. ``replace`` gets a span and how much of it no earlier span has covered."""

    def assemble(state: Column) -> Column:
        ordered = state["ordered"]
        covered = state["covered"]

        # In UTF-32 a code point is found without reading the text up to it. The added mark protects one in the text.
        def between(start: Column, end: Column) -> Column:
            encoded = substring(
                state["wide"], start * 4 + 1, greatest(end - start, lit(0)) * 4
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def up_to_end_of(span: Column, at: Column) -> Column:
            fresh = span["end"] - greatest(span["start"], covered[at])
            return concat_ws(
                "",
                between(covered[at], span["start"]),
                when(fresh > 0, replace(span, fresh)),
            )

        return concat_ws(
            "",
            transform(ordered, up_to_end_of),
            between(element_at(covered, -1), F.length(text)),
        )

    def with_coverage(ordered: Column) -> Column:
        covered = concat(array(lit(0)), prefix_scan(ordered["end"], greatest))
        return struct_of(ordered=ordered, covered=covered, wide=encode(text, "UTF-32"))

    return let(let(sort_array(spans), with_coverage), assemble)
