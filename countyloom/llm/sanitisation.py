"""Information-theoretic sanitisation of personal data using only built-in Spark functions.

Redacting an email address is not enough if it can be inferred from a nearby surname. Each
identifier is treated as a protected entity e, and corpus statistics measure how much a term t
reveals about it (Sánchez and Batet, "C-sanitized", JASIST 2016):

    IC(e) = log(N / n(e))        PMI(e, t) = log(N n(e, t) / (n(e) n(t)))

N is the total document count, n(e) and n(t) are the document frequencies of e and t, and n(e, t) is
the number of documents in which they co-occur at any distance. A term discloses e if
PMI(e, t) >= IC(e) / alpha. It is then replaced by its generalisation, or removed if the
generalisation also discloses e.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    isnull,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from countyloom.llm.arrays import (
    find_span_gaps,
    let,
    find_match_spans,
    replace_spans,
    sorted_contains,
)
from countyloom.llm.identifiers import (
    IDENTIFIER_KINDS,
    IdentifierKind,
    find_identifiers,
)
from countyloom.operators.joins import lookup_join
from countyloom.workspace import stage

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)

# Entities in up to this many documents are deduplicated by document list to avoid repeated work.
# More frequent entities are evaluated individually, with the same result.
_COMPARED_DOCUMENTS = 10_000


def truncated(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, as is common for postcodes and names."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifier kinds to protect and the thresholds for redacting related terms.

    With `alpha` set to 1, only terms that fully imply an entity are redacted; higher values redact
    more. A term must co-occur with the entity in at least `min_support` documents, since a single
    co-occurrence is insufficient evidence. `generalise` maps a lower-case term to a broader form
    (for example, from a taxonomy), or to null if there is none.
    """

    kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
    alpha: float = 1.25
    min_support: int = 2
    generalise: Callable[[Column], Column] = truncated


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _term_forms(terms: Column, policy: SanitisationPolicy) -> Column:
    """Return the lower-cased terms and their generalisations, deduplicated."""

    def append_generalisations(base_terms: Column) -> Column:
        return concat(
            base_terms, transform(base_terms, lambda term: policy.generalise(term))
        )

    lowercase_terms = transform(array_distinct(terms), lambda term: lower(term))
    return array_distinct(let(lowercase_terms, append_generalisations))


def _terms_adjacent_to_identifiers() -> Column:
    """Return terms that only appear after removing `identifiers`, such as "host" in "host10.0.0.1"."""
    text = col("text")
    remaining_text = array_join(find_span_gaps(text, col("identifiers"))["value"], " ")
    return array_except(_extract_terms(remaining_text), _extract_terms(text))


def _entity_occurrences(pii_docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (`row`, `entity`) pairs for entities meeting `min_support`, with n(e) as `with_entity`.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one
    representative is kept. The cost of a duplicated address list therefore scales with its term
    count rather than with terms times addresses.
    """
    occurrences = pii_docs.select(
        "row", explode(array_distinct("identifiers.entity")).alias("entity")
    )
    entity_counts = occurrences.groupBy("entity").agg(count("*").alias("with_entity"))
    frequent_entities = entity_counts.filter(col("with_entity") >= policy.min_support)
    occurrences = lookup_join(occurrences, frequent_entities, ["entity"], "inner")
    should_deduplicate = col("with_entity") <= _COMPARED_DOCUMENTS
    return (
        occurrences.filter(should_deduplicate)
        .groupBy("entity", "with_entity")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .groupBy("rows", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .select(explode("rows").alias("row"), "entity", "with_entity")
        .unionByName(occurrences.filter(~should_deduplicate))
    )


def _form_frequencies(
    docs: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each `form` (term or generalisation) meeting `min_support`, with n(t) as `with_form`."""
    forms = _term_forms(_extract_terms(col("text")), policy)
    adjacent_forms = array_except(_term_forms(col("attached"), policy), forms)
    return (
        docs.select(explode_outer(forms).alias("form"))
        .union(
            pii_docs.filter("size(attached) > 0").select(explode_outer(adjacent_forms))
        )
        .groupBy("form")
        .agg(count("*").alias("with_form"))
        .filter(col("with_form") >= policy.min_support)
    )


def _find_disclosing_forms(
    docs: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the sorted `disclosing` terms and generalisations for each `row` that has any."""
    information_content = log2(lit(docs.count()) / col("with_entity"))

    def pmi(count_col: str) -> Column:
        return information_content + log2(col(count_col) / col("with_form"))

    # Since n(e, t) <= n(e), prune forms whose PMI upper bound is below the threshold before counting.
    may_disclose = pmi("with_entity") >= information_content / policy.alpha
    is_disclosing = (pmi("count") > 0) & (
        pmi("count") >= information_content / policy.alpha
    )
    is_disclosing &= col("count") >= policy.min_support

    occurrences = stage(_entity_occurrences(pii_docs, policy))
    # The bound loosens as n(e) grows, so a form pruned for a row's most frequent entity can be
    # pruned for all of that row's entities.
    max_entity_counts = occurrences.groupBy("row").agg(
        F.max("with_entity").alias("with_entity")
    )
    forms = _term_forms(concat(_extract_terms(col("text")), "attached"), policy).alias(
        "forms"
    )
    doc_forms = stage(
        pii_docs.join(max_entity_counts, "row").select("row", "with_entity", forms)
    )
    doc_forms = doc_forms.select("row", "with_entity", explode("forms").alias("form"))
    frequencies = _form_frequencies(docs, pii_docs, policy)
    frequencies = frequencies.join(
        doc_forms.select("form").distinct(), "form", "left_semi"
    )
    candidates = lookup_join(doc_forms, frequencies, ["form"], "inner").filter(
        may_disclose
    )
    pairs = (
        stage(candidates.drop("with_entity"))
        .join(occurrences, "row")
        .filter(may_disclose)
    )
    disclosing_pairs = (
        pairs.groupBy("entity", "with_entity", "form", "with_form")
        .count()
        .filter(is_disclosing)
    )
    forms_to_redact = lookup_join(
        pairs,
        disclosing_pairs.select("entity", "form"),
        ["entity", "form"],
        "left_semi",
    )
    return forms_to_redact.groupBy("row").agg(
        sort_array(collect_set("form")).alias("disclosing")
    )


def _redaction_spans(policy: SanitisationPolicy) -> Column:
    """Build redaction spans for `identifiers` and the `disclosing` terms in the `text` between them."""

    def build_identifier_span(span: Column) -> Column:
        label = concat(lit("["), upper(span["kind"]), lit("]"))
        return struct(span["start"], span["rank"], span["end"], span["kind"], label)

    def find_term_spans(disclosing: Column) -> Column:
        def is_disclosing(term: Column) -> Column:
            return sorted_contains(disclosing, lower(term["value"]))

        def find_spans_in_gap(gap: Column) -> Column:
            def build_term_span(term: Column) -> Column:
                generalised = policy.generalise(lower(term["value"]))
                replacement = coalesce(
                    when(~sorted_contains(disclosing, generalised), generalised),
                    lit(""),
                )
                start, end = (gap["start"] + term[field] for field in ("start", "end"))
                return struct(
                    start, lit(len(policy.kinds)), end, lit("term"), replacement
                )

            return transform(
                F.filter(find_match_spans(gap["value"], _TERM_PATTERN), is_disclosing),
                build_term_span,
            )

        return flatten(
            transform(
                find_span_gaps(col("text"), col("identifiers")), find_spans_in_gap
            )
        )

    identifier_spans = transform("identifiers", build_identifier_span).cast(_SPANS_TYPE)
    all_spans = sort_array(
        concat(
            identifier_spans, let(col("disclosing"), find_term_spans).cast(_SPANS_TYPE)
        )
    )
    return when(isnull("disclosing"), identifier_spans).otherwise(all_spans)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact personal data and return each document's `doc_id`, redaction `spans` and new `text`.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `replacement`.
    Identifiers are replaced with labels such as `[EMAIL]`. A term that discloses an identifier is
    redacted, with kind `term`, throughout every document that contains both. Documents without
    identifiers are neither modified nor shuffled, but they contribute to the corpus statistics, as
    do terms inside identifiers.

    Null text has no spans and stays null. Each input row produces one output row regardless of its
    ID, and duplicate rows count as separate documents. Other columns are ignored.
    """
    identifiers = find_identifiers(col("text"), policy.kinds).alias("identifiers")
    annotated_docs = docs.select("doc_id", "text", identifiers)
    pii_docs = annotated_docs.filter("size(identifiers) > 0").withColumn(
        "attached", _terms_adjacent_to_identifiers()
    )
    pii_docs = stage(pii_docs.withColumn("row", monotonically_increasing_id()))
    docs_with_forms = pii_docs.join(
        _find_disclosing_forms(docs, pii_docs, policy), "row", "left"
    )
    redacted_text = replace_spans(
        col("text"), col("spans"), lambda span: span["replacement"]
    )
    redacted_docs = docs_with_forms.withColumn(
        "spans", _redaction_spans(policy)
    ).withColumn("text", redacted_text)
    unchanged_docs = annotated_docs.filter("size(identifiers) = 0").withColumn(
        "spans", array().cast(_SPANS_TYPE)
    )
    columns = (
        "doc_id",
        transform("spans", lambda s: s.dropFields("rank")).alias("spans"),
        "text",
    )
    return redacted_docs.select(*columns).union(unchanged_docs.select(*columns))
