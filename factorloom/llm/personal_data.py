"""Detect and redact personal data (PII) by bootstrapping from rule-based matches, using only built-in SQL functions.

Fixed rules detect email addresses, IP addresses, card numbers and phone numbers. These *base spans* are
always reported, and they seed mutual bootstrapping (Riloff and Jones, 1999; Agichtein and Gravano,
*Snowball*, 2000):

1. Every candidate identifier is an *instance*, and its surrounding words yield context *patterns*
   such as ``call me _`` or ``key =" _``. Together they form a bipartite graph over the whole corpus.
2. A pattern's confidence for a kind is the confidence-weighted fraction of its instances labeled with that kind.
   Kinds compete, so a generic context has low confidence for all of them. However, if nearly all of its
   instances are personal data of some kind, it labels the rest with the generic kind ``identifier``.
3. Instances of high-confidence patterns are labeled in turn, with decayed confidence, and scoring repeats.

Keys and tokens have no fixed format. A long mix of letters and digits is only a *hint* of a ``secret``: it adds
to its patterns' confidence but, like any other instance, is reported only if one of them reaches the threshold.

Pattern-instance edges are deduplicated, so duplicate documents add no evidence. A discovered instance is
flagged wherever it occurs. A short one, such as a PIN, may be a year elsewhere, so it is flagged only where a
high-confidence pattern of its kind matches. Span offsets are in code points, and end offsets are exclusive.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import (
    ROW_KEY,
    with_row_key,
    join_on_row_key,
    select_texts,
    materialize_and_cleanup,
)
from factorloom.llm.expressions import let, cumulative_sum
from factorloom.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    observe_metrics,
    require_columns,
    require_positive,
)
from factorloom.operators.joins import salted_join
from factorloom.workspace import materialize

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = "int(substr(if(place % 2 = 1, '0123456789', '0246813579'), int(substr(digits, -place, 1)) + 1, 1))"
_LUHN_SUM = (
    f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {_LUHN_TERM})"
)


class BaseRule(NamedTuple):
    """A regular expression and a SQL predicate that validates each matched ``value``."""

    pattern: str
    check: str


# Lookbehinds and possessive quantifiers don't change the matches.
# They keep matching linear and prevent stack overflows on long inputs.
BASE_KINDS = {
    "email": BaseRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": BaseRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": BaseRule(
        r"[0-9](?:[ -]?[0-9])++",
        let(
            f"if(length(digits) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
            digits=_DIGITS,
        ),
    ),
    "phone": BaseRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
}

# An instance is a number written in digit groups, or a token containing a digit or an at sign.
_GROUP = r"[0-9]++(?![\p{L}@])"
_GROUPED_NUMBER = (
    rf"(?![0-9.-]++(?<=[0-9])[\p{{L}}@])[+(]?{_GROUP}(?:(?:[ ./-]|\) ?| ?\(){_GROUP})*+"
)
_ALPHANUMERIC_ID = r"(?=[\p{L}._%+-]*+[0-9@])[\p{L}0-9]++(?:[._%+@-][\p{L}0-9]++)*+"
_INSTANCE = rf"(?<![\p{{L}}0-9._%+@-])(?:{_GROUPED_NUMBER}|{_ALPHANUMERIC_ID})"
_LOOKS_RANDOM = (
    r"value RLIKE r'\A[\w-]{20,}+\z' AND regexp_count(value, '[A-Za-z][0-9]') >= 2"
)
_HINT_CONFIDENCE = 0.9
_MIN_DISTINCTIVE_LENGTH = 6
_BLOCK_CHARACTERS = 512
ANY_KIND, SECRET = "identifier", "secret"
_SPAN_TYPE = "struct<start:int,precedence:int,end:int,kind:string>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for bootstrapping.

    A pattern is accepted if it reaches ``min_confidence`` and has at least ``min_support`` labeled instances.
    Confidence is multiplied by ``decay`` at each hop. To assign the generic ``identifier`` kind, a pattern's
    confidence across all kinds must exceed ``mixed_confidence``.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    mixed_confidence: float = 0.9
    min_support: int = 5
    decay: float = 0.95

    def __post_init__(self):
        require_positive(iterations=self.iterations, min_support=self.min_support)


DEFAULT_BOOTSTRAP = BootstrapConfig()


def _extract_matches(text: str, pattern: str, predicate: str, projection: str) -> str:
    """Build SQL for an array containing ``projection`` for each regex match that satisfies ``predicate``.

    Both expressions can reference the matched ``value``. The projection can also reference ``start``, ``stop``,
    and the unmatched text before (``gaps[at]``) and after (``gaps[at + 1]``) the match.
    """
    match_expr = let(projection, stop="stops[at]", start="stop - length(value)")
    results_expr = let(
        f"filter(transform(found, (value, at) -> if({predicate}, {match_expr}, NULL)), kept -> kept IS NOT NULL)",
        gaps=f"split({text}, r'{pattern}')",
        stops=cumulative_sum(
            "transform(found, (value, at) -> length(gaps[at]) + length(value))"
        ),
    )
    return let(
        f"if(size(found) = 0, array(), {results_expr})",
        found=f"regexp_extract_all({text}, r'{pattern}', 0)",
    )


def _prefilter_identifiers(text: str, matches_expr: str) -> str:
    """Build SQL that skips texts with no digit or at sign. Every match has one, so a cheap scan excludes most texts."""
    return f"if({text} RLIKE '[0-9@]', {matches_expr}, array())"


def base_spans(text: str) -> str:
    """Build SQL for the rule-based spans in a text expression, sorted by start and then :data:`BASE_KINDS` order."""
    spans_per_kind = [
        _extract_matches(
            text,
            *rule,
            f"cast(struct(start, {precedence}, stop, '{kind}') AS {_SPAN_TYPE})",
        )
        for precedence, (kind, rule) in enumerate(BASE_KINDS.items())
    ]
    return _prefilter_identifiers(
        text, f"sort_array(concat({', '.join(spans_per_kind)}))"
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``instance`` occurrence with its row key, span, ``patterns``, ``seed_kind`` (if any), ``is_hint``."""
    seed_cases = " ".join(
        f"WHEN exists(regexp_extract_all(value, r'{rule.pattern}', 0), value -> {rule.check}) THEN '{kind}'"
        for kind, rule in BASE_KINDS.items()
    )
    contexts = (
        "concat(try_element_at(earlier, -1), ' _')",
        "concat(try_element_at(earlier, -1), ' ', nullif(marks, ''), ' _')",
        "concat(try_element_at(earlier, -2), ' ', try_element_at(earlier, -1), ' _')",
        "concat(try_element_at(earlier, -1), ' _ ', get(later, 0))",
        "concat('_ ', get(later, 0), ' ', get(later, 1))",
    )
    two_words_args = r"r'\A(?:[^\p{L}\n]*+\p{L}++){0,2}+', 0"
    patterns = let(
        f"filter(array({', '.join(contexts)}), context -> context IS NOT NULL)",
        leading=f"lower(reverse(regexp_extract(reverse(gaps[at]), {two_words_args})))",
        marks=r"replace(element_at(split(leading, r'\p{L}+'), -1), ' ')",
        earlier=r"regexp_extract_all(leading, r'\p{L}+', 0)",
        later=rf"regexp_extract_all(lower(regexp_extract(gaps[at + 1], {two_words_args})), r'\p{{L}}+', 0)",
    )
    kind_fields = f"CASE WHEN {_LOOKS_RANDOM} THEN NULL {seed_cases} END AS seed_kind, {_LOOKS_RANDOM} AS is_hint"
    fields = f"start AS start, stop AS stop, lower(value) AS instance, {kind_fields}, {patterns} AS patterns"
    mentions = _extract_matches("row.text", _INSTANCE, "true", f"struct({fields})")
    return with_row_key(select_texts(docs)).selectExpr(
        *ROW_KEY, f"inline({_prefilter_identifiers('row.text', mentions)})"
    )


class DiscoveryResult(NamedTuple):
    """Accepted ``patterns`` and the ``instances`` found beyond the fixed rules, each with a kind and confidence."""

    patterns: DataFrame
    instances: DataFrame


def discover_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DiscoveryResult:
    """Iteratively score the pattern-instance graph built from materialized ``mentions``.

    Optional ``seeds``, with ``instance`` and ``kind`` columns, are treated as already discovered.
    """
    edges = mentions.selectExpr(
        "explode(patterns) AS pattern", "instance", "seed_kind", "is_hint"
    ).distinct()
    pattern_counts = aggregate(edges, ["pattern"], "count(*) AS reach").where(
        f"reach >= {settings.min_support}"
    )
    edges = materialize(
        salted_join(edges, pattern_counts, ["pattern"], spread_by=["instance"]), "edges"
    )

    rule_seeds = edges.where("seed_kind IS NOT NULL").selectExpr(
        "instance", "seed_kind AS kind"
    )
    user_seeds = (
        rule_seeds.limit(0)
        if seeds is None
        else seeds.selectExpr("lower(instance) AS instance", "kind").dropna()
    )
    rule_seeds, user_seeds = (
        df.selectExpr("*", "1D AS confidence") for df in (rule_seeds, user_seeds)
    )
    hints = edges.where("is_hint").selectExpr(
        "instance", f"'{SECRET}' AS kind", f"{_HINT_CONFIDENCE}D AS confidence"
    )
    discovered = user_seeds
    metrics = {"instances": 0, "belief": None}
    for _ in range(settings.iterations):
        labels = _select_best_kind(rule_seeds.union(hints).union(discovered))
        patterns = materialize(_score_patterns(edges, labels, settings), "patterns")
        inferred, observation = observe_metrics(
            _score_instances(edges.where("seed_kind IS NULL"), patterns, settings),
            "count(*) AS instances",
            "round(avg(confidence), 3) AS belief",
        )
        discovered = _select_best_kind(
            user_seeds.unionByName(materialize(inferred, "instances"))
        )
        previous_metrics = metrics
        metrics = observation.get
        if metrics == previous_metrics:
            break
    return DiscoveryResult(patterns, discovered)


def _select_best_kind(labels: DataFrame) -> DataFrame:
    return first_per_key(
        labels, ["instance"], f"kind = '{ANY_KIND}', confidence DESC, kind"
    )


def _score_patterns(
    edges: DataFrame, labels: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    expanded_labels = labels.selectExpr(
        "instance",
        "confidence",
        f"explode(array_distinct(array(kind, '{ANY_KIND}'))) AS kind",
    )
    labeled_edges = salted_join(
        edges, expanded_labels, ["instance"], spread_by=["pattern"], salts=1
    )
    confidence_expr = "round(sum(confidence) / (max(reach) + 1), 9) AS confidence"
    scored = aggregate(
        labeled_edges, ["pattern", "kind"], confidence_expr, "count(*) AS support"
    )
    accepted = scored.where(
        f"confidence >= {settings.min_confidence} AND support >= {settings.min_support}"
    )
    return accepted.where(
        f"kind <> '{ANY_KIND}' OR confidence > {settings.mixed_confidence}"
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Score each instance and kind as the noisy-OR of its patterns' confidences, multiplied by the decay."""
    matched_edges = salted_join(edges, patterns, ["pattern"], spread_by=["instance"])
    confidence_expr = (
        f"round({settings.decay} * (1 - exp(sum(log1p(-confidence)))), 9) AS confidence"
    )
    return aggregate(matched_edges, ["instance", "kind"], confidence_expr)


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return the keyed rows with ``base_spans`` (rule-based) and ``spans`` (rule-based and discovered)."""

    def discover_spans() -> DataFrame:
        mentions = materialize(find_mentions(docs), "mentions")
        patterns, instances = discover_identifiers(mentions, seeds, settings)
        labeled = salted_join(
            mentions.where("seed_kind IS NULL"),
            instances,
            ["instance"],
            spread_by=ROW_KEY,
        )
        is_unambiguous = (
            f"length(instance) >= {_MIN_DISTINCTIVE_LENGTH} OR confidence = 1"
        )
        ambiguous = labeled.where(f"NOT ({is_unambiguous})").selectExpr(
            "*", "explode(patterns) AS pattern"
        )
        specific_patterns = patterns.where(f"kind <> '{ANY_KIND}'").select(
            "pattern", "kind"
        )
        context_matches = salted_join(
            ambiguous,
            specific_patterns,
            ["pattern", "kind"],
            "left_semi",
            spread_by=ROW_KEY,
        )
        flagged = labeled.where(is_unambiguous).union(
            context_matches.select(labeled.columns)
        )
        span = f"cast(struct(start, {len(BASE_KINDS)}, stop, kind) AS {_SPAN_TYPE})"
        return aggregate(flagged, ROW_KEY, f"collect_set({span}) AS discovered")

    discovered = materialize_and_cleanup(docs.sparkSession, "spans", discover_spans)
    rows = join_on_row_key(docs, discovered, "left").selectExpr(
        "*", "row.doc_id", f"{base_spans('row.text')} AS base_spans"
    )
    return rows.selectExpr(
        "*", "sort_array(concat(base_spans, coalesce(discovered, array()))) AS spans"
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` and all ``spans`` for every row, including duplicates and null ids.

    Each span has a ``start``, an ``end`` and a ``kind``. Spans of different kinds may overlap.
    A null text has no spans.
    """
    return _with_spans(select_texts(docs), seeds, settings).select(
        "doc_id", "base_spans", "spans"
    )


def _redact_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each group of overlapping spans with a placeholder for the first span's kind."""
    # Seeking to a character offset scans all preceding text, so split the text into blocks
    # and read each gap between spans from only the blocks that cover it.
    block_size = _BLOCK_CHARACTERS
    gap_blocks = f"array_join(slice(blocks, int(reached / {block_size}) + 1, int((span.start - reached) / {block_size}) + 2), '')"
    gap = f"substr({gap_blocks}, reached % {block_size} + 1, span.start - reached)"
    replacement = let(
        f"if(span.start < reached, '', concat({gap}, '<', upper(span.kind), '>'))",
        reached="if(at = 0, 0, ends[at - 1])",
    )
    redacted_text = let(
        f"concat(array_join(transform(hidden, (span, at) -> {replacement}), ''), substr({text}, array_max(ends) + 1))",
        blocks=f"regexp_extract_all({text}, '(?s).{{1,{block_size}}}+', 0)",
        ends="sort_array(transform(hidden, span -> span.end))",
    )
    return let(f"if(size(hidden) = 0, {text}, {redacted_text})", hidden=spans)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Replace personal data in ``text`` with placeholders such as ``<EMAIL>``, updating ``n_chars`` if present.

    All rows and columns are preserved. Rows without spans, including null texts, are unchanged. Redacted texts
    get a second pass of the fixed rules because one number can mask another: an IP address and a card number
    separated by a space match as a single number.
    """
    require_columns(docs, ("doc_id", "text"), "redacting documents")
    two_pass_expr = let(
        _redact_spans("once", base_spans("once")),
        once=_redact_spans("row.text", "spans"),
    )
    rows = assign(
        _with_spans(docs, seeds, settings),
        {"redacted": f"if(size(spans) > 0, {two_pass_expr}, NULL)"},
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")
