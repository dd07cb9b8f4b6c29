"""Text quality rules based on repetition counts and histogram distances from a language profile.

Each text has two histograms: one over character classes, and one over a language's most frequent short
words plus an "other" bin. Each is compared with the language profile by Jensen-Shannon distance, which
ranges from 0 to 1. Only built-in Spark expressions are used, and evaluation requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.llm.frames import text_or_empty, with_struct_fields
from histmart.operators.skew import top_n_per_key

# The characters that ``n_symbols`` counts.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Character classes besides whitespace and "other": non-uppercase letters, uppercase letters, digits and punctuation.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    rf"[\p{{P}}&&[^{SYMBOLS}]]",
)
# Whitespace and lowercase Latin-1 letters make up most text, so they are stripped first. Listing them individually
# rather than as ranges lets Java compile them to a lookup table, which is far cheaper than the classes above.
_PLAIN_CHAR_PATTERN = (
    f"[{whitespace}{''.join(char for char in map(chr, range(256)) if char.islower())}]"
)
# Function words are short, so longer words always go in the "other" bin.
_MAX_COMMON_WORD_CHARS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Histograms of shorter texts are too noisy to evaluate.
    min_chars_for_classes: int = 200
    min_words_for_common: int = 60
    max_class_distance: float = 0.25
    max_word_distance: float = 0.24
    # Sampling noise in a squared distance scales with 1 / word count, so the thresholds are relaxed to match.
    chance_allowance: float = 5.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class distribution, common words and their relative frequencies among all words."""

    language: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]

    def __post_init__(self) -> None:
        if any("," in word for word in self.words):
            raise ValueError("a common word cannot hold a comma")


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 24,
    min_documents: int = 10,
    max_languages: int = 256,
    text_col: str = "text",
    language_col: str = "lang",
) -> list[LanguageProfile]:
    """Fit a profile for each language in ``docs``, using all of its texts.

    Class frequencies are medians over documents, so they are robust to a minority of junk. Within a text, a short
    word counts once per distinct next word, so repeated phrases do not inflate it. Only the ``max_languages``
    largest languages with at least ``min_documents`` non-blank texts are profiled. Rows with a null language
    are skipped, duplicate rows each count, and word frequency ties are broken lexicographically.
    """
    texts = docs.select(
        F.col(language_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    )
    texts = texts.filter(
        F.col("language").isNotNull() & F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    # Round to whole thousandths so the exact median needs at most a thousand counters.
    char_features = F.struct(
        _char_features(F.col("text"), _count_whitespace(F.col("text")))
    )
    class_freqs = F.transform(
        _eval_once(char_features, _char_class_distribution),
        lambda freq: F.round(freq * 1000),
    )
    medians = F.array(
        [F.median(F.col("shares")[i]) for i in range(len(_CHAR_CLASS_PATTERNS) + 2)]
    )
    languages = (
        with_struct_fields(texts, F.struct(class_freqs.alias("shares")))
        .groupBy("language")
        .agg(F.count("*").alias("documents"), medians.alias("medians"))
        .filter(F.col("documents") >= min_documents)
        .orderBy(F.desc("documents"), "language")
        .limit(max_languages)
    )

    # Each text yields one row per distinct bigram, plus a null-pair row that carries its long word count.
    usage = with_struct_fields(
        texts,
        _eval_once(
            F.array_remove(_split_on_whitespace(F.col("text")), ""), _word_usage
        ),
    )
    usage = usage.selectExpr(
        "language", "long_words", "explode(array_append(pairs, string(null))) as pair"
    )
    counts = usage.groupBy(
        "language", F.lower(F.substring_index("pair", " ", 1)).alias("word")
    )
    counts = counts.agg(F.expr("sum(if(pair is null, long_words, 1))").alias("count"))
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    # Sort non-alphabetic words last instead of filtering them, so both uses of the counts share one scan of the texts.
    is_alpha = F.col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    top_words = top_n_per_key(
        counts,
        ["language"],
        [is_alpha.desc(), F.desc("count"), F.asc("word")],
        common_words,
    )
    entry = F.when(is_alpha, F.struct("rank_no", "word", "count"))
    word_lists = top_words.groupBy("language").agg(
        F.array_sort(F.collect_list(entry)).alias("common")
    )
    language_stats = languages.join(totals, "language").join(word_lists, "language")
    return [
        LanguageProfile(
            language,
            [median / max(sum(medians), 1) for median in medians],
            words,
            [n / total for n in counts],
        )
        for language, medians, words, counts, total in sorted(
            language_stats.select(
                "language", "medians", "common.word", "common.count", "total"
            ).collect()
        )
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add quality metrics computed over each full text, and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words in an 8-word window that occurs more than once). ``base_failed``
    flags too few words or too many repeated ones. Any other text is kept unless it diverges from its own
    language profile and from all the others, so a wrong or null language is not penalized.
    ``reference``, ``class_distance`` and ``word_distance`` refer to its own language if that matches, otherwise to
    the nearest one. They are null if the base rules failed or the language has no profile. If the text is
    too short for a distance, that distance is null and its check is skipped.

    Null text is treated as empty and fails. A distance equal to its threshold passes. Rows, including duplicates, are
    evaluated independently; empty input gives empty output. Other columns pass through unless a result replaces them.
    """
    text = text_or_empty(text_col)
    language = F.col(language_col).cast("string")

    def apply_rules(features: Column, counts: Column) -> Column:
        n_words = counts["n_words"]
        failed = (n_words < thresholds.min_words) | (
            100 * counts["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        return _eval_once(
            F.when(
                ~failed,
                _match_language_profile(features, language, profiles, thresholds),
            ),
            lambda match: F.struct(
                *(counts[name].alias(name) for name in _quality_counts(text, features)),
                failed.alias("base_failed"),
                (~failed & F.coalesce(match["excess"] <= 0, F.lit(True))).alias("kept"),
                *(
                    match[name].alias(name)
                    for name in ("reference", "class_distance", "word_distance")
                ),
            ),
        )

    def compute_metrics(features: Column) -> Column:
        counts = F.struct(
            [
                count.cast("long").alias(name)
                for name, count in _quality_counts(text, features).items()
            ]
        )
        return _eval_once(counts, lambda values: apply_rules(features, values))

    return with_struct_fields(docs, _eval_once(_text_features(text), compute_metrics))


def jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(p_dist, q_dist, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.greatest(_array_sum(terms), F.lit(0.0)))


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _remove_chars(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"{characters}+", "")


def _split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on every whitespace character. The non-empty tokens are its words."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _count_whitespace(text: Column) -> Column:
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return n_spaces + F.regexp_count(text, F.lit(r"[\x09-\x0D]"))


def _char_features(text: Column, n_spaces: Column) -> list[Column]:
    """Return the length (``size``), whitespace count (``spaces``) and text stripped of plain characters (``rest``)."""
    return [
        F.length(text).alias("size"),
        n_spaces.alias("spaces"),
        _remove_chars(text, _PLAIN_CHAR_PATTERN).alias("rest"),
    ]


def _text_features(text: Column) -> Column:
    """Build the struct shared by all metrics: the text's ``words`` and its :func:`_char_features`."""

    def build_features(tokens: Column) -> Column:
        return F.struct(
            F.array_remove(tokens, "").alias("words"),
            *_char_features(text, F.size(tokens) - 1),
        )

    return _eval_once(_split_on_whitespace(text), build_features)


def _is_short_word(word: Column) -> Column:
    return F.length(word) <= _MAX_COMMON_WORD_CHARS


def _word_usage(words: Column) -> Column:
    """Return the distinct bigrams that start with a short word (``pairs``) and the number of ``long_words``."""

    def build_bigram(word: Column, next_word: Column) -> Column:
        return F.when(
            _is_short_word(word),
            F.concat(word, F.lit(" "), F.coalesce(next_word, F.lit(""))),
        )

    def summarize(bigrams: Column) -> Column:
        return F.struct(
            F.array_distinct(bigrams).alias("pairs"),
            (F.size(words) - F.size(bigrams)).alias("long_words"),
        )

    nullable_bigrams = F.zip_with(words, F.slice(words, 2, F.size(words)), build_bigram)
    return _eval_once(
        F.filter(nullable_bigrams, lambda bigram: bigram.isNotNull()), summarize
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier one."""
    return _eval_once(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _quality_counts(text: Column, features: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(features["words"]),
        "word_chars": features["size"] - features["spaces"],
        "n_symbols": F.length(_remove_chars(features["rest"], f"[^{SYMBOLS}]")),
        "n_dup_lines": _count_duplicates(
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            )
        ),
        "n_repeat_words": _eval_once(features["words"], _count_repeated_words),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    A prefilter that hashes four words per window rules out most texts. Full windows are compared only for the rest.
    """

    def hash_pairs(items: Column, offset: int) -> Column:
        def hash_with_shifted(arr: Column) -> Column:
            return F.zip_with(
                arr,
                F.slice(arr, offset + 1, F.size(arr)),
                lambda a, b: F.xxhash64(a, b),
            )

        return _eval_once(items, hash_with_shifted)

    # Append the start index to the window as an extra token, since strings sort several times faster than structs.
    def encode_window(start: Column) -> Column:
        parts = (
            part
            for offset in range(REPEAT_WINDOW)
            for part in (words[start + offset], F.lit(" "))
        )
        return F.concat(*parts, start.cast("string"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def select_duplicates(ngrams: Column) -> Column:
            return F.filter(
                sorted_windows,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        duplicates = _eval_once(
            F.transform(
                sorted_windows,
                lambda window: F.substring_index(window, " ", REPEAT_WINDOW),
            ),
            select_duplicates,
        )
        return F.sort_array(
            F.transform(
                duplicates,
                lambda window: F.substring_index(window, " ", -1).cast("int"),
            )
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return _array_sum(gaps)

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), encode_window)
    )
    may_repeat = F.when(
        F.size(words) > REPEAT_WINDOW,
        _count_duplicates(hash_pairs(hash_pairs(words, 2), REPEAT_WINDOW - 3)) > 0,
    )
    return F.when(
        may_repeat,
        _eval_once(_eval_once(windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _char_class_distribution(characters: Column) -> Column:
    """Compute the character class distribution from the :func:`_char_features` of a non-empty text."""
    size = characters["size"]
    n_spaces = characters["spaces"]

    def get_remaining_lengths(text: Column, patterns: Sequence[str]) -> Column:
        """Return the length of ``text``, followed by its length after stripping each character class in turn."""
        if not patterns:
            return F.array(F.length(text))
        return _eval_once(
            text,
            lambda s: F.concat(
                get_remaining_lengths(s, ()),
                get_remaining_lengths(_remove_chars(s, patterns[0]), patterns[1:]),
            ),
        )

    def to_distribution(lengths: Column) -> Column:
        n_letters, *other_counts = (
            lengths[i] - lengths[i + 1] for i in range(len(_CHAR_CLASS_PATTERNS))
        )
        counts = F.array(
            n_spaces, size - n_spaces - lengths[0] + n_letters, *other_counts
        )
        return _append_remainder(F.transform(counts, lambda count: count / size))

    return _eval_once(
        get_remaining_lengths(characters["rest"], _CHAR_CLASS_PATTERNS), to_distribution
    )


def _append_remainder(freqs: Column) -> Column:
    """Append the remaining probability mass so that ``freqs`` sums to 1."""
    return _eval_once(
        freqs,
        lambda arr: F.concat(arr, F.array(F.greatest(1 - _array_sum(arr), F.lit(0.0)))),
    )


def _word_distribution(words: Column, vocab: Column) -> Column:
    def to_frequencies(indices: Column) -> Column:
        counts = F.transform(
            vocab, lambda _, i: F.size(indices) - F.size(F.array_remove(indices, i + 1))
        )
        return F.transform(counts, lambda count: count / F.size(words))

    def find_vocab_indices(vocab_csv: Column) -> Column:
        def find_index(word: Column) -> Column:
            return F.when(
                _is_short_word(word), F.find_in_set(F.lower(word), vocab_csv)
            ).otherwise(0)

        return F.array_remove(F.transform(words, find_index), 0)

    return _append_remainder(
        _eval_once(
            _eval_once(F.array_join(vocab, ","), find_vocab_indices), to_frequencies
        )
    )


def _match_language_profile(
    features: Column,
    language: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> Column:
    """Return the match for the text's own language if it passes, otherwise the match with the lowest ``excess``."""
    words = features["words"]
    all_profiles = F.from_json(
        F.lit(json.dumps([asdict(profile) for profile in profiles])),
        "array<struct<language string, class_shares array<double>, words array<string>, word_shares array<double>>>",
    )

    def compare_to_profile(class_freqs: Column, profile: Column) -> Column:
        class_distance = jensen_shannon_distance(class_freqs, profile["class_shares"])
        word_distance = jensen_shannon_distance(
            _word_distribution(words, profile["words"]),
            _append_remainder(profile["word_shares"]),
        )
        distances = F.array(
            F.when(
                features["size"] >= thresholds.min_chars_for_classes, class_distance
            ),
            F.when(F.size(words) >= thresholds.min_words_for_common, word_distance),
        )
        return _eval_once(
            distances, lambda pair: build_match(profile["language"], pair[0], pair[1])
        )

    def build_match(
        profile_language: Column, class_distance: Column, word_distance: Column
    ) -> Column:
        raw_excess = F.greatest(
            class_distance**2 - thresholds.max_class_distance**2,
            word_distance**2 - thresholds.max_word_distance**2,
        )
        excess = F.coalesce(
            raw_excess - thresholds.chance_allowance / F.size(words), F.lit(0.0)
        )
        names = "excess", "reference", "class_distance", "word_distance"
        return F.struct(
            [
                value.alias(name)
                for name, value in zip(
                    names, (excess, profile_language, class_distance, word_distance)
                )
            ]
        )

    def select_match(class_freqs: Column) -> Column:
        def find_nearest(candidates: Column) -> Column:
            return F.array_min(
                F.transform(
                    candidates, lambda profile: compare_to_profile(class_freqs, profile)
                )
            )

        language_match = find_nearest(
            F.filter(all_profiles, lambda profile: profile["language"] == language)
        )
        return _eval_once(
            language_match,
            lambda match: F.when(
                language.isNull() | (match["excess"] > 0), find_nearest(all_profiles)
            ).otherwise(match),
        )

    return F.when(
        F.size(words) > 0, _eval_once(_char_class_distribution(features), select_match)
    )
