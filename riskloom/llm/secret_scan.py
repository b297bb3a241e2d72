"""Credential detection in pure Spark SQL, using regex patterns and a token randomness score.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are
fitted on labelled samples. A long token is a secret if it is much more likely under the first.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    initcap,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.llm.arrays import bind_once, sequence_from_one, exclusive_scan
from riskloom.llm.corpus import balanced_sample

ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
MIN_ASSIGNED_VALUE_LENGTH = 12

# Regex for each span kind. The order breaks ties between spans with the same start.
PATTERNS = {
    "assign": ASSIGNMENT_PREFIX_PATTERN + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "random": "[A-Za-z0-9+/_-]{12,}={0,2}",
}
PATTERN_KINDS = ("assign", "access", "hex")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
STATES = len(ALPHABET) + 1
SMOOTHING = 0.5
WORDS_PER_IDENTIFIER = 4
REDACTION = "[SECRET]"


def _literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array column, passed to Spark as a single string literal."""
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")


def _transition_indices(token: Column) -> Column:
    """Return each bigram's transition index. Characters outside the alphabet share one state."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            sequence_from_one(size(states) - 1),
            lambda i: states[i - 1] * STATES + states[i],
        )

    state_by_code = _literal_array(
        (ALPHABET.find(chr(code)) + 1 for code in range(128)), "int"
    )
    chars = split(token, "")
    states = transform(
        chars, lambda char: zeroifnull(get(state_by_code, F.ascii(char)))
    )
    return bind_once(states, encode_transitions)


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios of random strings versus identifiers for each character bigram."""

    log_ratios: tuple[float, ...]
    least_bits_per_character: float = 1.0

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits. Higher means more likely random."""
        log_ratios = _literal_array(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )

    def looks_random(self, token: Column) -> Column:
        """Return whether the token's log-likelihood ratio meets the per-character threshold."""
        return self.log_likelihood_ratio(
            token
        ) >= self.least_bits_per_character * length(token)


def fit_secret_model(
    samples: DataFrame, min_bits_per_character: float = 1.0
) -> SecretModel:
    """Fit both Markov chains on ``token`` and ``is_secret``, ignoring rows where either is null.

    Unless both classes are present, the returned model classifies no token as random.
    """
    bigrams = samples.filter(isnotnull("is_secret")).select(
        "is_secret", explode(_transition_indices(col("token"))).alias("pair")
    )
    counts, totals = Counter(), Counter()
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret, bigram] = count
        totals[is_secret, bigram // STATES] += count
    if len({is_secret for is_secret, _ in counts}) < 2:
        return SecretModel((-math.inf,) * STATES**2, min_bits_per_character)

    def estimate_prob(is_secret: bool, bigram: int) -> float:
        total = totals[is_secret, bigram // STATES]
        return (counts[is_secret, bigram] + SMOOTHING) / (total + SMOOTHING * STATES)

    log_ratios = tuple(
        math.log2(estimate_prob(True, bigram) / estimate_prob(False, bigram))
        for bigram in range(STATES**2)
    )
    return SecretModel(log_ratios, min_bits_per_character)


def generate_labelled_tokens(docs: DataFrame, sample_size: int = 200) -> DataFrame:
    """Generate synthetic training tokens from at most ``sample_size`` unlabelled texts.

    Negative samples are word sequences joined using common naming conventions. Positive samples
    are digests of those sequences in common key encodings.
    """
    texts = balanced_sample(
        docs.select("text", lit(0).alias("label")), "text", sample_size
    )

    def group_words(words: Column) -> Column:
        starts = sequence_from_one(size(words), WORDS_PER_IDENTIFIER)
        return transform(
            starts, lambda start: F.slice(words, start, WORDS_PER_IDENTIFIER)
        )

    plain_words = regexp_extract_all(lower("text"), lit(r"(?<!\w)[a-z]+(?!\w)"), 0)
    word_groups = texts.select(
        explode(bind_once(plain_words, group_words)).alias("words")
    )
    word_groups = word_groups.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    snake_case = array_join("words", "_")
    number = pmod(xxhash64(snake_case), lit(2100)).cast("string")
    identifiers = (
        array_join("words", ""),
        upper(snake_case),
        concat(snake_case, lit("_"), number),
        concat(array_join("words", "-"), lit("-"), number, lit("-"), reverse(number)),
        concat(number, lit("/"), array_join("words", "/")),
        replace(initcap(array_join("words", " ")), lit(" "), lit("")),
        repeat(substring(lit(ALPHABET), number.cast("int") % len(ALPHABET) + 1, 1), 8),
    )
    base64 = F.base64(unhex(sha2(snake_case, 384)))
    keys = (
        md5(snake_case),
        upper(sha1(snake_case)),
        left(base64, lit(32)),
        translate(right(base64, lit(32)), "+/", "-_"),
        upper(translate(left(base64, lit(24)), "+/", "")),
    )
    samples = [
        struct(token.alias("token"), lit(is_secret).alias("is_secret"))
        for is_secret, tokens in ((False, identifiers), (True, keys))
        for token in tokens
    ]
    return word_groups.select(inline(array(*samples)))


def _match_spans(
    text: Column, kind: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost ``kind`` matches that satisfy ``predicate``.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """
    pattern = PATTERNS[kind]
    rank = list(PATTERNS).index(kind)

    def build_span(segment: Column, offset: Column) -> Column:
        start = offset + segment["gap"]
        end = start + segment["size"]
        fields = start.alias("start"), lit(rank).alias("rank"), end.alias("end")
        return when(segment["accepted"], struct(*fields))

    def build_segment(match: Column, gap: Column) -> Column:
        sizes = (length(gap).alias("gap"), length(match).alias("size"))
        return struct(*sizes, predicate(match).alias("accepted"))

    def segments_to_spans(segments: Column) -> Column:
        lengths = transform(segments, lambda segment: segment["gap"] + segment["size"])
        return array_compact(
            zip_with(segments, exclusive_scan(lengths, lambda a, b: a + b), build_span)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        spans = bind_once(zip_with(matches, gaps, build_segment), segments_to_spans)
        return when(exists(matches, predicate), spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _has_long_value(assignment: Column) -> Column:
    value = regexp_replace(assignment, f"^{ASSIGNMENT_PREFIX_PATTERN}", "")
    return length(value) >= MIN_ASSIGNED_VALUE_LENGTH


def find_secret_spans(text: Column, model: SecretModel) -> Column:
    """Return secret spans as (kind, start, end) in code points, sorted by start and then kind."""
    predicates = {
        "assign": _has_long_value,
        "random": lambda token: model.looks_random(token),
    }
    span_arrays = [
        _match_spans(text, kind, predicates.get(kind, lambda _: lit(True)))
        for kind in PATTERNS
    ]
    kinds = array(*map(lit, PATTERNS))

    def label_span(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        return struct(kinds[span["rank"]].alias("kind"), *bounds)

    return transform(sort_array(concat(*span_arrays)), label_span)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column of spans found in the full text. Null or empty texts have none.

    Start offsets are zero-based and end offsets are exclusive. Different kinds of span may overlap.
    """
    return docs.withColumn("secrets", find_secret_spans(col("text"), model))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = REDACTION
) -> DataFrame:
    """Replace each group of overlapping secrets with one ``placeholder``, keeping other text."""
    text = col("text")

    def replace_spans(spans: Column, chars: Column) -> Column:
        def redact_span(span: Column, prev_end: Column) -> Column:
            prefix = array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            return when(span["start"] >= prev_end, concat(prefix, lit(placeholder)))

        segments = zip_with(
            spans,
            exclusive_scan(spans["end"], lambda a, b: greatest(a, b)),
            redact_span,
        )
        return concat(
            array_join(segments, ""), substr(text, array_max(spans["end"]) + 1)
        )

    def redact_text(spans: Column) -> Column:
        redacted = bind_once(split(text, ""), lambda chars: replace_spans(spans, chars))
        return when(size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", bind_once(find_secret_spans(text, model), redact_text)
    )
