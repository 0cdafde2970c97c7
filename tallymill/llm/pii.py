"""PII detection using regex rules and context patterns bootstrapped from the corpus. Built-in functions only.

Every value that the rules accept is a seed. The one or two words before a seed, plus the seed's shape,
form a pattern, such as "call me" and a number. Patterns and the identifiers that follow them form a
bipartite graph that is scored iteratively: a pattern by its identifiers, an identifier by its best
pattern. High-confidence patterns thus find identifiers that the rules miss, which then support new patterns.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.corpus import broadcast_if_small, texts
from tallymill.operators.joins import skew_join
from tallymill.session import create_local_df
from tallymill.workspace import persist_as_table


class _PiiRule(NamedTuple):
    pattern: str
    hint: (
        str  # cheap prefilter regex; a text that fails it cannot match the full pattern
    )
    accepts: Callable[[Column], Column] = lambda _: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and start-of-match assertions don't affect what matches. They keep runtime
# linear and stack depth constant on a text that is a single very long word or number.
_RULES = {
    "email": _PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": _PiiRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.[0-9]", _is_ip
    ),
    "card": _PiiRule(
        r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", _is_card
    ),
    "phone": _PiiRule(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
}
KINDS = tuple(_RULES)

# Shapes of values that may be PII, depending on their context.
_SHAPE_PATTERNS = {
    "address": r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    "code": r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{6,}+",
    "number": r"[+(]?+[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
}
_CANDIDATE = "candidate"
_CANDIDATE_RULE = _PiiRule(
    rf"(?<![\w.%+-])(?:{'|'.join(_SHAPE_PATTERNS.values())})", r"[0-9@\[(]"
)
_WORD_PATTERN = r"\p{L}+"
# Context words must fall within this many characters before an identifier.
_CONTEXT_WINDOW_CHARS = 80
# Fraction of documents sampled to prefilter patterns before the full scan. Affects cost only, never the result.
_PREVIEW = 1 / 16
_IDENTIFIER_SCHEMA = "value string, kind string, confidence double"


class BootstrapConfig(NamedTuple):
    """Iteration count and acceptance thresholds for pattern bootstrapping."""

    iterations: int = 3
    # Minimum number of distinct known identifiers that must follow a pattern.
    min_support: int = 3
    # Confidence = summed confidence of those identifiers / (the pattern's distinct identifiers + 1).
    min_confidence: float = 0.5
    # Selectivity = distinct identifiers / (those + distinct context occurrences without one). Filters out words like "the".
    min_selectivity: float = 0.25


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, an array of ``start``, ``end``, ``kind``, ``learned``, ``confidence``.

    Spans are sorted and use end-exclusive code point offsets. The rules find leftmost, non-overlapping
    matches per kind: ``email`` addresses; ``ip`` addresses with octets up to 255; ``card`` numbers
    of 12 to 19 digits that pass the Luhn check; ``phone`` numbers with a plus sign and 9 to 15 digits.
    Learned spans are added to these. ``seeds`` may supply more known identifiers as ``kind`` and ``value``.
    Ties between equally likely kinds go to the first in alphabetical order.

    A null or empty text has no spans. Each input row produces one output row, even if its id is null or
    duplicated, and duplicate texts don't affect pattern scores. Other columns are ignored, and empty input
    gives empty output.
    """
    corpus = texts(documents)
    scanned = persist_as_table(_scan(corpus))
    match_spans = persist_as_table(_explode_match_spans(scanned))
    candidates = match_spans.filter(F.col("kind") == _CANDIDATE).drop("kind")

    rule_checks = (
        F.when(F.col("kind") == kind, rule.accepts(F.col("value")))
        for kind, rule in _RULES.items()
    )
    rule_spans = match_spans.filter(F.coalesce(*rule_checks)).withColumns(
        {"learned": F.lit(False), "confidence": F.lit(1.0)}
    )
    user_seeds = _prepare_user_seeds(documents.sparkSession, seeds)
    discovered = _discover_identifiers(
        _build_pattern_graph(corpus, candidates, user_seeds, bootstrap), bootstrap
    )
    learned_spans = skew_join(
        candidates, discovered.union(user_seeds), ["value"]
    ).withColumn("learned", F.lit(True))

    span = F.struct("start", "end", "kind", "learned", "confidence")
    spans_by_row = (
        rule_spans.unionByName(learned_spans)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return scanned.join(spans_by_row, "row_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _scan(corpus: DataFrame) -> DataFrame:
    """Extract each text's matches, with the preceding gap's length and, for candidates, its trailing text."""
    rules = {**_RULES, _CANDIDATE: _CANDIDATE_RULE}
    text = F.col("text")
    match_columns = {kind: _extract_matches(text, rule) for kind, rule in rules.items()}

    def build_match_structs(kind: str) -> Column:
        count = F.size(kind)
        gaps = F.when(
            count > 0, F.slice(F.split(text, rules[kind].pattern), 1, count)
        ).otherwise(F.array())

        def to_struct(value: Column, gap: Column) -> Column:
            preceding_text = F.right(
                gap, F.lit(_CONTEXT_WINDOW_CHARS if kind == _CANDIDATE else 0)
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                F.length(gap).alias("gap"),
                preceding_text.alias("before"),
            )

        return F.zip_with(kind, gaps, to_struct)

    return corpus.withColumns(match_columns).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.concat(*map(build_match_structs, rules)).alias("matches"),
    )


def _explode_match_spans(scanned: DataFrame) -> DataFrame:
    """Explode matches into rows and compute their offsets from a running sum of gap and match lengths."""
    running_window = (
        Window.partitionBy("row_id", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        scanned.select("row_id", F.posexplode("matches"))
        .select("row_id", "pos", "col.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(running_window))
        .select(
            "row_id",
            "kind",
            "value",
            "before",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
        )
    )


def _extract_matches(text: Column, rule: _PiiRule) -> Column:
    return F.when(
        text.rlike(rule.hint), F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    ).otherwise(F.array())


def _classify_shape(value: Column) -> Column:
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in _SHAPE_PATTERNS.items()
        )
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _contexts_ending_at(words: Column, index: Column) -> Column:
    """Return the unigram and bigram ending at ``index``, omitting any that are out of bounds."""
    word = F.get(words, index)
    return F.array_compact(
        F.array(word, F.concat(F.get(words, index - 1), F.lit(" "), word))
    )


def _classify_seed(value: Column) -> Column:
    def matches_rule(rule: _PiiRule) -> Column:
        return F.exists(
            F.regexp_extract_all(value, F.lit(rule.pattern), 0), rule.accepts
        )

    # Check phone before card: a phone number's digits may pass the Luhn check by chance.
    return F.coalesce(
        *(
            F.when(matches_rule(_RULES[kind]), kind)
            for kind in ("email", "phone", "ip", "card")
        )
    )


def _prepare_user_seeds(spark: SparkSession, seeds: DataFrame | None) -> DataFrame:
    """Return the user-supplied seeds that no rule already matches, deduplicated by value."""
    if seeds is None:
        return create_local_df(spark, [], _IDENTIFIER_SCHEMA)
    unmatched = seeds.filter(
        _classify_seed(F.col("value")).isNull() & F.col("kind").isNotNull()
    )
    return persist_as_table(
        unmatched.groupBy("value").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )


def _build_pattern_graph(
    corpus: DataFrame,
    candidates: DataFrame,
    user_seeds: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    """Return the distinct edges from a selective pattern (``context``, ``shape``) to a ``value``.

    Each edge also has its pattern's number of ``identifiers``, and its value's ``seed_kind``, if any.
    """
    value, words = F.col("value"), F.col("words")
    shape = _classify_shape(value)
    edges = (
        candidates.withColumn("words", _extract_words(F.col("before")))
        .select(
            F.explode(_contexts_ending_at(words, F.size(words) - 1)).alias("context"),
            shape.alias("shape"),
            value,
        )
        .distinct()
    )
    labelled_edges = skew_join(edges, user_seeds, ["value"], "left").withColumn(
        "seed_kind", F.coalesce("kind", _classify_seed(value))
    )
    edges = persist_as_table(labelled_edges.drop("kind", "confidence"))

    # A pattern that matches only seeds cannot discover new identifiers.
    patterns = persist_as_table(
        edges.groupBy("context", "shape", "seed_kind")
        .agg(F.count("*").alias("identifiers"), F.count("seed_kind").alias("seeds"))
        .groupBy("context", "shape")
        .agg(
            *(F.sum(name).alias(name) for name in ("identifiers", "seeds")),
            F.max("seeds").alias("of_one_kind"),
        )
        .withColumn(
            "of_any_shape", F.sum("identifiers").over(Window.partitionBy("context"))
        )
        .filter(
            (F.col("identifiers") > config.min_support)
            & (F.col("identifiers") > F.col("seeds"))
        )
    )
    viable = _prune_patterns(patterns, edges, config)
    selective = _filter_selective_patterns(
        corpus, viable, config.min_selectivity
    ).select("context", "shape", "identifiers")
    return persist_as_table(
        skew_join(edges, persist_as_table(selective), ["context", "shape"])
    )


def _prune_patterns(
    patterns: DataFrame, edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Drop the ``patterns`` that cannot meet the support and confidence thresholds in any iteration.

    The upper bound assumes that all patterns are selective, and that every reachable value has confidence 1
    and the most favourable kind. As a corpus grows, more common words precede identifiers by chance, and
    this prunes them without scanning for their occurrences.
    """
    join_keys = ["context", "shape"]
    max_support = F.col("of_one_kind") + F.zeroifnull("reached")
    is_viable = (max_support >= config.min_support) & (
        max_support / (F.col("identifiers") + 1) >= config.min_confidence
    )
    non_seed_edges = edges.filter(F.col("seed_kind").isNull())
    viable = persist_as_table(
        patterns.withColumn("reached", F.lit(0)).filter(is_viable)
    )
    previous_count = 0
    for _ in range(config.iterations - 1):
        if (count := viable.count()) == previous_count:
            break
        values = persist_as_table(
            skew_join(non_seed_edges, viable.select(join_keys), join_keys, "left_semi")
            .select("value")
            .distinct()
        )
        reachable_counts = (
            skew_join(non_seed_edges, values, ["value"], "left_semi")
            .groupBy(join_keys)
            .agg(F.count("*").alias("reached"))
        )
        viable = persist_as_table(
            patterns.join(reachable_counts, join_keys, "left").filter(is_viable)
        )
        previous_count = count
    return viable.drop("reached")


def _filter_selective_patterns(
    corpus: DataFrame, patterns: DataFrame, min_selectivity: float
) -> DataFrame:
    """Keep the ``patterns`` with few misses, i.e. occurrences of their context that no identifier follows.

    Common words are detected by two miss counts: their distinct neighbours across the corpus, and their misses
    per hit in the texts that contain their identifiers. The larger is used, and duplicate texts inflate neither.
    """
    if patterns.isEmpty():
        return patterns
    is_selective = (
        F.col("identifiers") / (F.col("of_any_shape") + F.zeroifnull("misses"))
        >= min_selectivity
    )
    # Misses only grow with more texts, so a pattern that fails on a sample can be dropped before the full shuffle.
    sample_misses = _count_distinct_misses(
        _uses(corpus.sample(_PREVIEW, seed=0), patterns)
    )
    patterns = persist_as_table(
        patterns.join(sample_misses, "context", "left")
        .filter(is_selective)
        .drop("misses")
    )
    if patterns.isEmpty():
        return patterns
    occurrences = persist_as_table(_uses(corpus, patterns))
    return (
        patterns.join(_count_distinct_misses(occurrences), "context", "left")
        .join(_sum_identifier_miss_ratios(occurrences), ["context", "shape"], "left")
        .withColumn("misses", F.greatest("misses", "beside"))
        .filter(is_selective)
    )


def _uses(corpus: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each occurrence of the contexts in ``patterns``, with the ``value`` that follows it, if any.

    ``left`` and ``right`` are the neighbouring words, and are empty next to an identifier or a text boundary.
    Inside an identifier, both are that identifier's hash. Hash collisions may let other contexts through.
    """
    text, words = F.col("text"), F.col("words")
    gaps = F.when(
        F.size("value") > 0, F.split(text, _CANDIDATE_RULE.pattern)
    ).otherwise(F.array(text))
    segments = F.concat(gaps, "value")
    is_gap = F.array_repeat(F.lit(True), F.size("value") + 1)
    value_in_window = F.when(
        F.right("run", F.lit(_CONTEXT_WINDOW_CHARS)).rlike(_WORD_PATTERN),
        F.col("value"),
    )
    identifier_hash = F.when(F.col("is_gap").isNull(), F.xxhash64("run").cast("string"))
    padded = F.concat(F.lit(["", ""]), words, F.lit([""]))
    slice_starts = enumerate(("earlier", "previous", "word", "right"), start=1)
    shifted = (
        F.slice(padded, start, F.size(words)).alias(name)
        for start, name in slice_starts
    )
    contexts = F.array(
        F.struct(F.col("previous").alias("left"), F.col("word").alias("context")),
        F.struct(
            F.col("earlier").alias("left"),
            F.concat_ws(" ", "previous", "word").alias("context"),
        ),
    )
    context_keys = broadcast_if_small(
        patterns.select(F.xxhash64("context").alias("key"))
    )
    return (
        corpus.withColumns(
            {
                "row_id": F.monotonically_increasing_id(),
                "value": _extract_matches(text, _CANDIDATE_RULE),
            }
        )
        .select(
            "row_id",
            F.inline_outer(
                F.arrays_zip(segments.alias("run"), "value", is_gap.alias("is_gap"))
            ),
        )
        .select(
            "row_id",
            value_in_window.alias("value"),
            identifier_hash.alias("inside"),
            _extract_words(F.col("run")).alias("words"),
        )
        .select("row_id", "value", "inside", F.inline_outer(F.arrays_zip(*shifted)))
        .withColumn("value", F.when(F.col("right") == "", F.col("value")))
        .select("row_id", F.inline_outer(contexts), "right", "value", "inside")
        .join(context_keys, F.xxhash64("context") == F.col("key"), "left_semi")
        .select(
            "row_id",
            "context",
            "value",
            *(F.coalesce("inside", side).alias(side) for side in ("left", "right")),
        )
    )


def _count_distinct_misses(occurrences: DataFrame) -> DataFrame:
    """Count each context's ``misses`` as the smaller of its distinct left and right neighbour counts.

    A duplicated passage has the same neighbour on at least one side, even if it begins or ends with the context.
    """
    # Fall back to the right neighbour, so occurrences with no left neighbour aren't all treated as duplicates.
    left = F.when(F.col("left") != "", F.col("left")).otherwise(
        F.concat(F.lit(" "), "right")
    )
    misses = F.least(F.count_distinct(left), F.count_distinct("right"))
    return (
        occurrences.filter(F.col("value").isNull())
        .groupBy("context")
        .agg(misses.alias("misses"))
    )


def _sum_identifier_miss_ratios(occurrences: DataFrame) -> DataFrame:
    """Sum, per pattern, each distinct identifier's lowest miss-to-hit ratio among the texts that contain it."""
    # Use decimals so that the sum is independent of row order.
    miss_ratio = F.try_divide(F.count("*") - F.count("value"), F.count("value")).cast(
        "decimal(18, 6)"
    )
    ratios_by_text = occurrences.groupBy("row_id", "context").agg(
        miss_ratio.alias("beside")
    )
    return (
        occurrences.filter(F.col("value").isNotNull())
        .join(ratios_by_text, ["row_id", "context"])
        .groupBy("context", "value")
        .agg(F.min("beside").alias("beside"))
        .groupBy("context", _classify_shape(F.col("value")).alias("shape"))
        .agg(F.sum("beside").cast("double").alias("beside"))
    )


def _discover_identifiers(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score the graph iteratively. Return the ``kind`` and ``confidence`` of each non-seed ``value`` discovered."""
    non_seed_edges = edges.filter(F.col("seed_kind").isNull())
    discovered = create_local_df(edges.sparkSession, [], _IDENTIFIER_SCHEMA)
    for _ in range(0 if non_seed_edges.isEmpty() else config.iterations):
        # Decimal sums are order-independent, so threshold checks don't depend on partitioning.
        weight = F.coalesce("confidence", F.lit(1.0)).cast("decimal(10, 9)")
        confident_patterns = persist_as_table(
            skew_join(edges, discovered, ["value"], "left")
            .groupBy(
                "context",
                "shape",
                "identifiers",
                F.coalesce("seed_kind", "kind").alias("kind"),
            )
            .agg(
                F.count("*").alias("support"),
                F.sum(weight).cast("double").alias("evidence"),
            )
            .filter(
                F.col("kind").isNotNull() & (F.col("support") >= config.min_support)
            )
            .select(
                "context",
                "shape",
                "kind",
                F.expr("evidence / (identifiers + 1)").alias("confidence"),
            )
            .filter(F.col("confidence") >= config.min_confidence)
        )
        discovered = persist_as_table(
            skew_join(non_seed_edges, confident_patterns, ["context", "shape"])
            .groupBy("value")
            .agg(
                F.min_by("kind", F.struct(-F.col("confidence"), "kind")).alias("kind"),
                F.max("confidence").alias("confidence"),
            )
        )
    return discovered
