"""Detect personal data (PII) using Snowball-style bootstrapping (Agichtein and Gravano, 2000).

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds, and their
surrounding words become context patterns. Patterns and identifier-like tokens form a bipartite
graph that is scored iteratively: a pattern's confidence is derived from the tokens it matches, and
a token takes the highest confidence among its patterns. Tokens matched by a trusted pattern are
treated as PII wherever they occur and seed the next iteration.
"""

import logging
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.measures import total
from epitally.llm.corpus import broadcast_if_within_limit, store, sanitized_text
from epitally.operators.skew import join_salted

log = logging.getLogger(__name__)

# Regexes for each seed kind. The lookbehinds and possessive quantifiers do not affect the matches;
# they keep matching linear and prevent stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# Matches tokens of at least six characters that contain a digit, an underscore or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}_@.+/-])(?=[\p{L}.+/-]*+[0-9_@])[\p{L}\p{N}_@.+/-]{5,}[\p{L}\p{N}]"
)
# Negative examples: dates, year ranges, decimals, versions, and invalid card numbers or IP
# addresses. They lower the confidence of any context pattern that matches them.
_NON_PII_PATTERN = (
    r"^(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{2,4}|(?:19|20)\d\d[/-](?:19|20)?\d\d"
    r"|[+-]?\d+\.\d+|v?\d\d?\.\d+\.\d+|\d{16,19}|\d+\.\d+\.\d+\.\d+)$"
)
_CONTEXT_TOKEN, _CONTEXT_CHARS = r"\p{L}+|[:=#]", 48
# Pattern confidence penalties: per unlabelled token, per non-PII token, and a smoothing prior.
_UNKNOWN_WEIGHT = 0.25
_ORDINARY_WEIGHT = 2.0
_DOUBT = 1.0
# Discovery converges when no new tokens are found and the mean confidence gain is at most this.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for iterative identifier discovery.

    Patterns scoring at least `min_confidence` are trusted. Discovery runs until convergence; if
    `max_rounds` is set and reached first, it stops and logs a warning.
    """

    min_confidence: float = 0.75
    max_rounds: int | None = None


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `(doc_id, spans)` per row, with each span's `kind`, `start`, `end` and `confidence`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by kind, in `KINDS` order,
    then by start. Seeds are the leftmost matches of each kind that pass validation, and may overlap
    seeds of other kinds. Discovered identifiers never overlap a seed.

    Null and empty texts have no spans, and long texts are scanned in full. Every input row produces
    a result, even if its ID is null or duplicated. Duplicates add no evidence for a pattern. Empty
    input produces empty output.
    """
    spans, _ = _find_spans(docs, bootstrap)
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order, "kind", "start", "end", "confidence"))
    )
    spans_by_row = spans.groupBy("row_key").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans")
    )
    rows = docs.select(_row_key().alias("row_key"))
    return rows.join(spans_by_row, "row_key", "left").select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged and labelled with the first
    span's kind. Rows without spans, including null texts, are unchanged. In redacted rows,
    `length_column` is set to the new character count if `docs` has that column.
    """
    spans, n_spans = _find_spans(docs, bootstrap)
    span_window = Window.partitionBy("row_key").orderBy(
        "first_byte", F.desc("end_byte"), "kind"
    )
    max_prev_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = F.when(
        F.col("first_byte") >= F.col("reached"),
        F.struct("reached", "first_byte", "kind"),
    )
    redactions_by_row = (
        spans.withColumn("reached", F.coalesce(max_prev_end, F.lit(0)))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
            F.max("end_byte").alias("tail"),
        )
    )

    def build_redacted_segment(span: Column) -> Column:
        prefix = F.substring(
            "bytes", span["reached"] + 1, span["first_byte"] - span["reached"]
        )
        return F.concat(
            prefix.cast("string"), F.lit("["), F.upper(span["kind"]), F.lit("]")
        )

    redacted_text = F.concat(
        F.array_join(F.transform("cuts", build_redacted_segment), ""),
        F.substr("bytes", F.col("tail") + 1).cast("string"),
    )
    rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    redacted_rows = (
        rows.join(
            broadcast_if_within_limit(redactions_by_row, n_spans), "row_key", "left"
        )
        .withColumn("text", F.col("row.text").cast("string"))
        .withColumn("bytes", sanitized_text().cast("binary"))
        .withColumn("redacted", redacted_text)
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    if length_column in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return redacted_rows.select(row.alias("row")).select("row.*")


def _row_key() -> Column:
    """Build a null-safe join key from the document ID and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("digest"),
    )


def _find_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> tuple[DataFrame, int]:
    """Return the spans of seeds and discovered identifiers, and an upper bound on their count."""
    mentions, n_mentions = store(_extract_mentions(docs), "mentions")
    identifiers = _discover_identifiers(mentions, bootstrap)
    spans = mentions.drop("patterns")
    unlabelled_spans = spans.filter(F.col("is_seed").isNull())
    identifier_spans = join_salted(
        unlabelled_spans, identifiers, ["instance"], n_rows=n_mentions
    )
    seed_spans = spans.filter("is_seed").withColumn("confidence", F.lit(1.0))
    return seed_spans.unionByName(identifier_spans), n_mentions


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and identifier-like tokens with their offsets and context patterns.

    `is_seed` is true for seeds, false for non-PII tokens and null for unlabelled tokens. Each
    mention's value is stored only as a hash, in `instance`.
    """
    # Every seed and identifier-like token contains at least one of these characters.
    texts = docs.select(_row_key().alias("row_key"), sanitized_text()).filter(
        "text rlike '[0-9_@]'"
    )
    match_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind, pattern in (
            SEED_PATTERNS | {DISCOVERED_KIND: _IDENTIFIER_PATTERN}
        ).items()
    )
    value = F.col("value")
    left_context = F.get("gaps", "number")
    right_context = F.get("gaps", F.col("number") + 1)
    matches = (
        texts.select("row_key", F.inline(F.array(*match_structs)))
        .select(
            "row_key", "kind", "gaps", F.posexplode("values").alias("number", "value")
        )
        .select(
            "row_key",
            "kind",
            "number",
            F.xxhash64(value).alias("instance"),
            _is_seed(F.col("kind"), value).alias("is_seed"),
            _context_patterns(left_context, right_context).alias("patterns"),
            F.length(value).alias("n_chars"),
            F.length(left_context).alias("gap_chars"),
            F.octet_length(value).alias("n_bytes"),
            F.octet_length(left_context).alias("gap_bytes"),
        )
    )

    cumulative_window = Window.partitionBy("row_key", "kind").orderBy("number")
    end = (
        F.sum(F.col("gap_chars") + F.col("n_chars")).over(cumulative_window).cast("int")
    )
    end_byte = (
        F.sum(F.col("gap_bytes") + F.col("n_bytes")).over(cumulative_window).cast("int")
    )
    mentions = (
        matches.repartition("row_key")
        .distinct()
        .select(
            *("row_key", "kind", "instance", "is_seed", "patterns"),
            (end - F.col("n_chars")).alias("start"),
            end.alias("end"),
            (end_byte - F.col("n_bytes")).alias("first_byte"),
            end_byte.alias("end_byte"),
        )
        .filter(F.col("is_seed") | (F.col("kind") == DISCOVERED_KIND))
    )
    return (
        mentions.withColumn("stays", F.col("is_seed") | ~_overlaps_seed())
        .filter("stays")
        .drop("stays")
    )


def _is_seed(kind: Column, value: Column) -> Column:
    """Validate a match for its seed kind. For other tokens, return false if non-PII, else null."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(value.rlike(_NON_PII_PATTERN), False)
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of up to 19 digits, doubling every second digit from the right."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    terms = (
        F.substring(padded if pos % 2 else doubled, pos, 1) for pos in range(1, 20)
    )
    return sum(term.cast("int") for term in terms) % 10 == 0


def _context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build the lexical patterns around a mention, such as `mail to _` and `_ for details`."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_TOKEN), 0)

    left_tokens = tokenize(F.right(left_context, F.lit(_CONTEXT_CHARS)))
    right_tokens = tokenize(F.left(right_context, F.lit(_CONTEXT_CHARS)))
    far_left, near_left = (
        F.try_element_at(left_tokens, F.lit(index)) for index in (-2, -1)
    )
    near_right = F.get(right_tokens, 0)
    far_right = F.get(right_tokens, 1)
    return F.array(
        F.concat(near_left, F.lit(" _")),
        F.concat(far_left, F.lit(" "), near_left, F.lit(" _")),
        F.concat(near_left, F.lit(" _ "), near_right),
        F.concat(F.lit("_ "), near_right, F.lit(" "), far_right),
    )


def _overlaps_seed() -> Column:
    window = Window.partitionBy("row_key")
    last_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        window.orderBy("start")
    )
    next_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        window.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )


def _discover_identifiers(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return `(instance, confidence)` for unlabelled tokens matched by trusted patterns."""
    edges = mentions.select(
        "instance", "is_seed", F.explode("patterns").alias("pattern")
    )
    edges, n_edges = store(
        edges.filter(F.col("pattern").isNotNull()).distinct(), "pattern-graph"
    )
    is_seed = F.col("is_seed")
    unlabelled_edges = edges.filter(F.col("is_seed").isNull())

    # Use decimals so that sums do not depend on aggregation order.
    confidence = F.col("confidence").cast("decimal(7, 6)")
    pii_score = F.coalesce(is_seed.cast("int"), confidence, F.lit(0))
    penalty_weight = (
        F.when(~is_seed, _ORDINARY_WEIGHT)
        .otherwise(_UNKNOWN_WEIGHT)
        .cast("decimal(3, 2)")
    )
    support = F.sum(pii_score).cast("double")
    penalty = F.sum((1 - pii_score) * penalty_weight).cast("double")

    identifiers = unlabelled_edges.select(
        "instance", F.lit(0.0).alias("confidence")
    ).limit(0)
    confidence_sum = 0.0
    # Confidences are non-decreasing and bounded by 1, which guarantees convergence.
    for _ in islice(count(), bootstrap.max_rounds):
        trusted_patterns = (
            join_salted(edges, identifiers, ["instance"], "left", n_rows=n_edges)
            .groupBy("pattern")
            .agg((support / (support + penalty + _DOUBT)).alias("confidence"))
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        grouped_matches = join_salted(
            unlabelled_edges, trusted_patterns, ["pattern"], n_rows=n_edges
        ).groupBy("instance")
        identifiers, n_identifiers = store(
            grouped_matches.agg(F.max("confidence").alias("confidence")), "identifiers"
        )
        prev_sum = confidence_sum
        confidence_sum = float(identifiers.agg(total(confidence)).first()[0])
        if confidence_sum - prev_sum <= min(
            _CONVERGENCE_TOLERANCE * n_identifiers, bootstrap.min_confidence / 2
        ):
            break
    else:
        log.warning(
            "Discovery had not settled at max_rounds=%d; identifiers may be missed",
            bootstrap.max_rounds,
        )
    return identifiers
