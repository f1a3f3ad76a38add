"""Personal data (PII) detection by bootstrapping from the contexts of validated seeds, using only built-in functions.

1. E-mail addresses, IP addresses, card numbers and phone numbers that pass strict validation are *seeds*.
   Any other string that looks like an identifier is a *candidate*.
2. The words around each mention form *patterns*, such as ``call me at _``. Patterns and the distinct
   values they match form a bipartite graph.
3. A pattern is trusted for a kind if that kind's share of its values is far above the base rate.
   Candidates matched by trusted patterns are labeled, and vote for their other patterns in the next round.

This follows Snowball (Agichtein and Gravano, 2000). Each distinct value counts once,
so duplicate documents do not inflate a pattern's support.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootline.llm.documents import (
    document_key,
    pack_documents,
    text_or_empty,
    unpack_with_text,
    extract_words,
)
from rootline.llm.scratch import stored
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join

# One regex per seed kind. The possessive quantifiers and lookbehinds do not affect the matches; they keep
# matching linear and prevent stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A candidate is a token containing a digit or an @, optionally followed by more digit groups.
CANDIDATE_REGEX = (
    r"(?<![A-Za-z0-9._@/+-])(?=[A-Za-z._/+-]*+[0-9@]|\([0-9]++\))\(?[A-Za-z0-9]++"
    r"(?:(?:[._@/+-]|(?<=[0-9])\)?\x20?\(?(?=[0-9]))[A-Za-z0-9]++)*+"
)
MIN_CANDIDATE_LENGTH = 6
# Appended to the seed kind to label values that were discovered but not validated, e.g. phone_like.
DISCOVERED_SUFFIX = "_like"

_CANDIDATE = "candidate"
_REQUIRED_CHARACTERS = {"email": "@", "phone": "+"}
_CONTEXT_CHARS = 48
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_GAP = r"[^\p{L}\p{N}]*+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern thresholds and the iteration limit for bootstrapping.

    A trusted pattern needs ``least_support`` known values and ``least_confidence``. Its confidence is the Wilson
    lower bound of its precision, with ``caution`` as the z-score, rescaled so that the kind's base rate
    is 0 and certainty is 1. Bootstrapping stops after ``rounds`` iterations, or when no new values are found.
    """

    rounds: int = 4
    least_support: int = 3
    least_confidence: float = 0.5
    caution: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the key ``doc`` for every row.

    A span has ``start`` and ``end`` (0-based code points, end exclusive), ``kind``, ``confidence`` and the
    ``pattern`` that discovered it, which is null for a seed. Spans are sorted by start. Each seed regex
    yields leftmost non-overlapping matches, and a match that fails validation is not retried; seeds of
    different kinds may overlap. ``seeds`` adds known ``(kind, value)`` rows, such as customer numbers.

    A null or empty text has no spans. Ties between kinds or patterns go to the name that sorts last. Long texts
    are scanned in full, duplicate rows are each reported, other columns are ignored, and empty input returns no rows.
    """
    mentions = stored(_extract_mentions(docs), "mentions")
    if seeds is not None:
        custom_seeds = checkpoint(
            seeds.groupBy("value").agg(F.max("kind").alias("given_kind"))
        )
        mentions = lookup_join(mentions, custom_seeds, ["value"]).withColumn(
            "kind", F.coalesce("kind", "given_kind")
        )
    discovered = _discover_values(mentions, bootstrap)
    inferred_kind = F.concat("kind", F.lit(DISCOVERED_SUFFIX)).alias("kind")
    discovered_mentions = lookup_join(
        mentions.where("kind IS NULL").drop("kind"), discovered, ["value"], "inner"
    )
    spans = discovered_mentions.select(
        "doc", "start", "end", inferred_kind, "confidence", "pattern"
    ).unionByName(
        mentions.where("kind IS NOT NULL").select(
            "doc", "start", "end", "kind", F.lit(1.0).alias("confidence")
        ),
        allowMissingColumns=True,
    )
    span = F.struct("start", "end", "kind", "confidence", "pattern")
    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    report = docs.select(document_key()).join(spans_by_doc, "doc", "left")
    return report.select(
        "doc.doc_id", F.coalesce("spans", F.array()).alias("spans"), "doc"
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all rows with each span replaced by its kind, e.g. ``[EMAIL]``. Other texts and nulls are unchanged."""
    flagged_docs = find_personal_data(docs, seeds, bootstrap).where(F.size("spans") > 0)
    spans = flagged_docs.select("doc", F.inline("spans")).distinct()
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = (
        spans.withColumn(
            "kept_from", F.coalesce(F.max("end").over(preceding), F.lit(0))
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "kept_from", "kind"))).alias(
                "cuts"
            ),
            F.max("end").alias("end"),
        )
    )

    def render_redaction(redaction: Column) -> Column:
        prefix = F.substr(
            "row.text",
            redaction["kept_from"] + 1,
            redaction["start"] - redaction["kept_from"],
        )
        return F.concat(prefix, F.lit("["), F.upper(redaction["kind"]), F.lit("]"))

    redacted = F.concat(
        F.array_join(F.transform("cuts", render_redaction), ""),
        F.substr("row.text", F.col("end") + 1),
    )
    return unpack_with_text(
        pack_documents(docs).join(redactions, "doc", "left"),
        F.coalesce(redacted, "row.text"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return every seed with its ``kind``, and every candidate that overlaps no seed with a null ``kind``."""
    texts = docs.select(document_key(), text_or_empty().alias("text")).where(
        F.col("text").rlike("[0-9@]")
    )
    scans = [
        _scan_matches(name, regex)
        for name, regex in {**SEED_REGEXES, _CANDIDATE: CANDIDATE_REGEX}.items()
    ]
    scanned = texts.select("doc", F.inline(F.array(*scans)))
    values_with_gaps = F.arrays_zip(
        "values", "gaps", F.slice("gaps", 2, F.array_size("gaps")).alias("next_gaps")
    )
    matches = scanned.select(
        "doc", "shape", F.posexplode(values_with_gaps).alias("number", "match")
    ).select(
        "doc",
        "shape",
        "number",
        F.col("match.values").alias("value"),
        F.length("match.gaps").alias("gap"),
        F.right("match.gaps", F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left("match.next_gaps", F.lit(_CONTEXT_CHARS)).alias("after"),
    )
    matches = matches.dropna(subset="value").distinct().repartition("doc")

    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("doc", "shape").orderBy("number")
    )
    spans = matches.withColumn("end", end.cast("int")).withColumn(
        "start", F.col("end") - F.length("value")
    )
    is_seed = F.col("kind").isNotNull()
    is_candidate = (F.col("shape") == _CANDIDATE) & (
        F.length("value") >= MIN_CANDIDATE_LENGTH
    )
    labeled = spans.withColumn(
        "kind", F.when(_passes_validation(), F.col("shape"))
    ).where(is_seed | is_candidate)

    doc_window = Window.partitionBy("doc")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (last_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    mentions = labeled.withColumn("overlaps", overlaps).where(
        is_seed | ~F.col("overlaps")
    )
    return mentions.select(
        "doc", "start", "end", "value", "kind", _context_patterns().alias("patterns")
    )


def _scan_matches(name: str, regex: str) -> Column:
    """Return the regex matches in ``text`` and the gaps around them, whose lengths determine the match offsets."""
    text = F.col("text")
    fields = (
        F.lit(name).alias("shape"),
        extract_words(text, regex).alias("values"),
        F.split(text, regex).alias("gaps"),
    )
    return F.when(text.contains(_REQUIRED_CHARACTERS.get(name, "")), F.struct(*fields))


def _passes_validation() -> Column:
    regex_name = F.col("shape")
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (
        F.when(
            regex_name == "ip", F.col("value").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        )
        .when(
            regex_name == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(regex_name == "phone", F.length(digits).between(9, 15))
        .otherwise(regex_name == "email")
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(extract_words(F.reverse(digits), "[0-9]"), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns() -> Column:
    """Build a mention's context patterns: one word before, two before, one on each side, and two after."""
    before, after = (
        F.lower(F.regexp_replace(side, r"\s+", " ")) for side in ("before", "after")
    )
    slot = F.lit("_")

    def prev_words(n_words: int) -> Column:
        return F.regexp_substr(before, F.lit(rf"(?:\p{{L}}++{_GAP}){{{n_words}}}$"))

    def next_words(n_words: int) -> Column:
        return F.regexp_substr(after, F.lit(rf"^(?:{_GAP}\p{{L}}++){{{n_words}}}"))

    contexts = [
        (prev_words(1), slot),
        (prev_words(2), slot),
        (prev_words(1), slot, next_words(1)),
        (slot, next_words(2)),
    ]
    return F.array_compact(F.array(*(F.concat(*parts) for parts in contexts)))


def _discover_values(mentions: DataFrame, bootstrap: BootstrapConfig) -> SizedDataFrame:
    """Return the candidates matched by trusted patterns, as ``(value, confidence, kind, pattern)``."""
    exploded = mentions.select(F.explode("patterns").alias("pattern"), "value", "kind")
    edges = stored(
        exploded.groupBy("pattern", "value").agg(F.max("kind").alias("kind")),
        "pattern-graph",
    )
    unlabeled_edges = edges.where("kind IS NULL").drop("kind")
    seed_votes = edges.where("kind IS NOT NULL").select(
        "pattern", "kind", F.lit(1.0).alias("confidence")
    )
    base_rate = F.count("*") / max(edges.count(), 1)
    base_rates = checkpoint(seed_votes.groupBy("kind").agg(base_rate.alias("share")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    sizes = checkpoint(sizes.where(F.col("n_values") > bootstrap.least_support))

    def label_candidates(votes: DataFrame) -> SizedDataFrame:
        vote_totals = votes.groupBy("pattern", "kind").agg(
            F.count("*").alias("n"), F.sum("confidence").alias("votes")
        )
        supported = lookup_join(
            vote_totals.where(F.col("n") >= bootstrap.least_support),
            sizes,
            ["pattern"],
            "inner",
        )
        scored = lookup_join(supported, base_rates, ["kind"]).select(
            "pattern", "kind", _confidence(bootstrap.caution)
        )
        trusted = checkpoint(
            scored.where(F.col("confidence") >= bootstrap.least_confidence)
        )
        best_match = F.max(F.struct("confidence", "kind", "pattern")).alias("best")
        matched = lookup_join(unlabeled_edges, trusted, ["pattern"], "inner")
        return checkpoint(
            matched.groupBy("value").agg(best_match).select("value", "best.*")
        )

    discovered = label_candidates(seed_votes)
    previous_count = 0
    for _ in range(1, bootstrap.rounds):
        if discovered.rows == previous_count:
            break
        labeled = discovered.select(
            "value", "kind", "confidence", F.col("pattern").alias("found_by")
        )
        # Exclude a value's vote for the pattern that discovered it, so a pattern cannot reinforce itself.
        votes = lookup_join(unlabeled_edges, labeled, ["value"], "inner").where(
            "pattern != found_by"
        )
        previous_count = discovered.rows
        discovered = label_candidates(
            seed_votes.unionByName(votes.select(seed_votes.columns))
        )
    return discovered


def _confidence(z_score: float) -> Column:
    n = F.col("n_values")
    votes = F.col("votes")
    base_rate = F.col("share")
    z2 = z_score**2
    lower_bound = (
        votes + z2 / 2 - z_score * F.sqrt(votes * (n - votes) / n + z2 / 4)
    ) / (n + z2)
    return F.round(F.try_divide(lower_bound - base_rate, 1 - base_rate), 6).alias(
        "confidence"
    )
