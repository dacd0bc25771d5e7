"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Fixed rules match well-formed e-mail and IP addresses, card numbers and international phone numbers.
High-recall patterns then generate overlapping candidates, boosted trees score each one from its
format and the learned cue words on either side, and a calibrated threshold per PII kind selects the
spans to redact. All items in a list share the context around that list.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from boutbook.llm.boosting import Tree, fit_trees, build_margin_sql, margins
from boutbook.llm.calibration import (
    fit_platt_scaling,
    find_precision_threshold,
    sigmoid,
)
from boutbook.llm.cues import (
    HARMLESS,
    lookup_cue_kinds,
    learn_cues,
    extract_stems_after,
    extract_stems_before,
)
from boutbook.llm.rows import text_or_empty
from boutbook.llm.spans import (
    chunk_text,
    let,
    matches,
    merge_spans,
    redact,
    build_rule_spans,
    running,
    span,
    stretch,
)
from boutbook.sources.scratch import materialize

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very
# long inputs.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
RULE_KINDS = ("email", "ip", "card", "phone")

SPELLED_EMAIL = (
    r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"
    r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][\w-]{1,62}+){1,4}"
)
IPV6_PATTERN = r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])"
NUMBER_PATTERNS = {
    "card_like": r"(?<!\d)\d(?:[ .-]?\d){11,18}(?!\d)",
    "local_phone": r"(?<!\d)\(?\d(?:\)?[ ./-]?\(?\d){6,13}(?!\d)",
    "national_id": r"(?<!\w)[A-Z]{0,2}\d(?:[ -]?\d){5,14}[A-Z]?(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "birth_date": (
        r"(?<!\w)(?:\d{1,4}[./-]\d{1,2}[./-]\d{1,4}|[A-Z][a-z]{2,8}+\.? \d\d?[a-z]{0,2}, \d{4}"
        r"|\d\d?[.a-z]{0,2} (?:de |of )?\p{L}{3,10}+,? (?:de )?\d{4})(?!\d)"
    ),
}
MODEL_KINDS = ("spelled_email", "ipv6", *NUMBER_PATTERNS)

# Separators allowed between two list items.
LIST_SEPARATOR_PATTERN = r"^[\s,;/|*•-]*+(?:(?:and|or|und|oder|et|ou|y|o)\s++)?\z"
CONTEXT_CHARS = 60
# Number of trees in the format-only baseline model that cue words are evaluated against.
NUM_FORMAT_TREES = 15
CHAR_COUNT_PATTERNS = (r"\d", "[a-z]", "[A-Z]", " ", "-", r"\.", "/", ":", r"[()\[\]]")
VALUE_PATTERNS = ("^0", "^[3-6]", "::", r"(?i)\bdot\b")
# Detect candidates that are only part of a longer word or number.
LEFT_CONTEXT_PATTERNS = (r"\w\z", r"\d[ .,:/-]\z", r"[#$€£+]\z")
RIGHT_CONTEXT_PATTERNS = (r"^\w", r"^[ .,:/-]\d", "^[/@]")


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling and a probability threshold per PII kind.

    ``cues`` maps a word stem to the kind it indicates when it appears within ``context_chars`` of a
    candidate or its enclosing list.
    """

    cues: Mapping[str, str]
    context_chars: int
    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def scores(self, candidates_col: str) -> Column:
        """Return the calibrated probability of each candidate in the named array column."""
        margin = f"{self.slope}D * {build_margin_sql(self.trees, 'one.features')} + {self.intercept}D"
        return expr(f"transform({candidates_col}, one -> 1 / (1 + exp(-({margin}))))")

    def accepts(self, scored_span: Column) -> Column:
        threshold_map = create_map(
            *(lit(part) for pair in self.thresholds.items() for part in pair)
        )
        return scored_span["score"] >= threshold_map[scored_span["kind"]]


def train_span_model(
    labelled: DataFrame,
    max_candidates: int = 50_000,
    precision: float = 0.95,
    context_chars: int = CONTEXT_CHARS,
) -> SpanModel:
    """Learn cue words and fit trees on texts labelled with ``spans`` (``kind, start, end``).

    Samples at most ``max_candidates`` candidates. Those from a quarter of the texts are held out to
    calibrate the scores and find the threshold (at least 0.5) that achieves ``precision``. If there
    is a ``template`` column, texts that share a template are held out together, so thresholds are
    tuned on phrasing the model has never seen.
    """
    split_hash = xxhash64(
        "template" if "template" in labelled.columns else "text"
    ).alias("draw")
    examples = materialize(labelled.select("text", "spans", split_hash))
    examples = examples.withColumn(
        "one", explode(candidates(text_or_empty(), context_chars))
    )
    label_sql = "exists(spans, s -> s.kind = one.kind AND s.start = one.start AND s.end = one.end)"
    examples = materialize(
        examples.selectExpr("one", "draw", f"{label_sql} IS TRUE AS label")
    )
    sample = examples.orderBy(xxhash64("one", "draw", "label")).limit(max_candidates)
    is_held_out = col("draw") % 4 == 0

    stems = concat("one.before", "one.after")
    rows = (
        sample.filter(~is_held_out)
        .select(stems, "one.kind", "one.format", "label")
        .collect()
    )
    if not rows:
        raise ValueError("the labelled texts hold no candidate to learn from")
    contexts, *columns = zip(*rows)
    kinds, format_features, labels = map(np.array, columns)
    baseline_scores = sigmoid(
        margins(fit_trees(format_features, labels, NUM_FORMAT_TREES), format_features)
    )
    cues = learn_cues(contexts, kinds, labels, baseline_scores)

    rows = sample.select(
        "one.kind", _build_features(col("one"), cues), is_held_out, "label"
    ).collect()
    kinds, features, held_out, labels = map(np.array, zip(*rows))
    trees = fit_trees(features[~held_out], labels[~held_out])
    raw_margins, kinds, labels = (
        margins(trees, features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(raw_margins, labels)
    scores = sigmoid(slope * raw_margins + intercept)
    thresholds = {
        kind: max(
            0.5,
            find_precision_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            ),
        )
        for kind in MODEL_KINDS
    }
    return SpanModel(cues, context_chars, trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add PII ``spans`` (``kind, start, end, score``), sorted by start, and the ``redacted`` text.

    Rule-based spans are always kept, even if they overlap, and have no score. Null or empty text is
    returned unchanged with no spans, other text is scanned in full, and empty input returns no
    rows. Duplicate rows and other columns pass through. Requires no shuffle.
    """

    def with_features(candidate: Column) -> Column:
        return candidate.withField("features", _build_features(candidate, model.cues))

    text = text_or_empty()
    scored = zip_with(
        "spans",
        model.scores("spans"),
        lambda candidate, score: span(candidate["kind"], candidate, score),
    )
    return (
        docs.withColumn(
            "spans", transform(candidates(text, model.context_chars), with_features)
        )
        .withColumn(
            "spans",
            merge_spans(_find_rule_spans(text), F.filter(scored, model.accepts)),
        )
        .withColumn("redacted", redact(col("text"), col("spans")))
    )


def _find_rule_spans(text: Column) -> Column:
    def is_ip(value: Column) -> Column:
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)

    def is_card(value: Column) -> Column:
        return when(length(_extract_digits(value)).between(13, 19), _passes_luhn(value))

    def is_phone(value: Column) -> Column:
        return length(_extract_digits(value)).between(9, 15)

    def apply_rules(has_digit: Column) -> Column:
        return concat(
            build_rule_spans("email", matches(text, EMAIL_PATTERN, text.contains("@"))),
            build_rule_spans("ip", matches(text, IPV4_PATTERN, has_digit), is_ip),
            build_rule_spans("card", matches(text, CARD_PATTERN, has_digit), is_card),
            build_rule_spans(
                "phone", matches(text, PHONE_PATTERN, has_digit), is_phone
            ),
        )

    return let(text.rlike("[0-9]"), apply_rules)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    return (aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10).eqNullSafe(
        0
    )


def candidates(text: Column, context_chars: int) -> Column:
    """Return the matches of every candidate pattern as ``kind, start, end`` plus model inputs.

    ``format`` holds the features of the match itself. ``before`` and ``after`` hold the stems of
    the surrounding words, nearest first; list items use the words around the whole list.
    """

    def match_pattern(kind: str, pattern: str, prefilter: Column | None) -> Column:
        def to_candidate(match: Column, index: Column) -> Column:
            continues_list = (index > 0) & match["gap"].rlike(LIST_SEPARATOR_PATTERN)
            return match.withField("kind", lit(kind)).withField(
                "follows", continues_list
            )

        return transform(matches(text, pattern, prefilter), to_candidate)

    def match_all_patterns(has_digit: Column) -> Column:
        return concat(
            match_pattern("spelled_email", SPELLED_EMAIL, None),
            match_pattern("ipv6", IPV6_PATTERN, text.contains(":")),
            *(
                match_pattern(kind, pattern, has_digit)
                for kind, pattern in NUMBER_PATTERNS.items()
            ),
        )

    def enrich_matches(all_matches: Column, chunks: Column) -> Column:
        def get_left_context(end: Column) -> Column:
            return stretch(chunks, greatest(end - context_chars, lit(0)), end)

        def get_right_context(start: Column) -> Column:
            return stretch(chunks, start, start + context_chars)

        def enrich_match(match: Column, list_bounds: Column) -> Column:
            context = array(
                get_left_context(match["start"]), get_right_context(match["end"])
            )
            return struct(
                *(match[name].alias(name) for name in ("kind", "start", "end")),
                let(
                    context,
                    lambda sides: _build_format_features(match, sides[0], sides[1]),
                ).alias("format"),
                extract_stems_before(get_left_context(list_bounds[0])).alias("before"),
                extract_stems_after(get_right_context(list_bounds[1])).alias("after"),
            )

        return zip_with(all_matches, _find_list_bounds(all_matches), enrich_match)

    def with_context(all_matches: Column) -> Column:
        enriched = let(
            chunk_text(text), lambda chunks: enrich_matches(all_matches, chunks)
        )
        return when(size(all_matches) > 0, enriched).otherwise(array())

    return let(let(text.rlike("[0-9]"), match_all_patterns), with_context)


def _find_list_bounds(all_matches: Column) -> Column:
    """Return the start and end offsets of the list that contains each match.

    A list is a run of consecutive matches chained by the ``follows`` flag.
    """

    def get_index_if_last(_: Column, index: Column) -> Column:
        return when(~get(all_matches, index + 1)["follows"].eqNullSafe(True), index)

    first_indices = running(
        transform(all_matches, lambda match, index: when(~match["follows"], index)),
        greatest,
    )
    last_indices = reverse(
        running(reverse(transform(all_matches, get_index_if_last)), least)
    )
    return zip_with(
        first_indices,
        last_indices,
        lambda i, j: array(all_matches[i]["start"], all_matches[j]["end"]),
    )


def _build_format_features(
    match: Column, left_context: Column, right_context: Column
) -> Column:
    value = match["value"]
    features = [
        *(match["kind"] == kind for kind in MODEL_KINDS),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in CHAR_COUNT_PATTERNS),
        *(length(regexp_extract(value, pattern, 0)) for pattern in (r"\w+", r"\w+$")),
        _passes_luhn(value),
        *(value.rlike(pattern) for pattern in VALUE_PATTERNS),
        *(left_context.rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(right_context.rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*(feature.cast("int") for feature in features))


def _build_features(candidate: Column, cues: Mapping[str, str]) -> Column:
    """Return the format features plus cue features for the left, right and combined contexts.

    Each context adds three features: the nearest cue's code, its distance in words, and the
    distance to the first cue for the candidate's kind. The codes are 1 for another kind, 2 for a
    non-PII value, 3 for no cue and 4 for the candidate's kind.
    """

    def encode_cue(kind: Column) -> Column:
        code = when(kind == candidate["kind"], 4).when(kind == HARMLESS, 2)
        return code.when(kind.isNotNull(), 1)

    def summarize_cues(codes: Column) -> Column:
        nearest = coalesce(get(array_compact(codes), 0), lit(3))
        distances = (array_position(codes, code).cast("int") for code in (nearest, 4))
        return array(nearest, *distances)

    def build_cue_features(side_codes: Column) -> Column:
        return flatten(
            transform(array_append(side_codes, flatten(side_codes)), summarize_cues)
        )

    stems = array(candidate["before"], candidate["after"])
    side_codes = transform(
        stems, lambda side: transform(lookup_cue_kinds(side, cues), encode_cue)
    )
    return concat(candidate["format"], let(side_codes, build_cue_features))
