import math
import random
import re
from collections import Counter

import pytest

from histmart.llm.quality_rules import (
    QualityThresholds,
    LanguageProfile,
    fit_language_profiles,
    evaluate_quality,
)
from histmart.model import STRING, struct_type
from histmart.runtime import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

_GERMAN_STOPWORDS = "der die und den von zu das mit sich des"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def table(spark, rows):
    return create_local_df(
        spark, rows, struct_type(lang=STRING, text=STRING)
    ).repartition(2)


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(0)
    rows = [("en", generate_prose(rng, 300)) for _ in range(30)] + [
        ("de", generate_prose(rng, 300, _GERMAN_STOPWORDS)) for _ in range(30)
    ]
    rows += [
        ("en", "### $$$ " * 50),
        ("rare", "too few texts"),
        (None, "no language"),
        ("en", None),
        ("en", " "),
    ]
    return fit_language_profiles(
        with_conflicting_columns(table(spark, rows), "language", "word", "shares"),
        common_words=10,
    )


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def distance(p_dist, q_dist):
    kl_terms = [
        p * math.log2(2 * p / (p + q))
        for p, q in [*zip(p_dist, q_dist), *zip(q_dist, p_dist)]
        if p > 0
    ]
    return math.sqrt(sum(kl_terms) / 2)


def test_counts_match_brute_force(spark, references):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "a\r\n", " \n", "#<🙂>\t", "&&|\x0b"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randrange(90)))
        for _ in range(400)
    ]
    long_text = generate_prose(rng, 60_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + " " + long_text[:3000],
        "a " * 8,
        "a " * 9,
    ]
    # Pairs of 8-grams that differ in exactly one word.
    texts += [
        "a b c d e f g h " + "a b c d e f g h".replace(word, word + "\x01")
        for word in "abcdefgh"
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(
            table(spark, [("en", text) for text in texts]), "n_words", "kept"
        ),
        references,
    )
    assert_same_rows(
        result_df.select("text", *_COUNT_COLUMNS),
        [(text, *brute_force(text)) for text in texts],
    )
    assert result_df.filter("kept is null or kept and base_failed").collect() == []


def test_profiles_contain_common_words_for_languages_with_enough_texts(references):
    assert [(profile.language, profile.words[0]) for profile in references] == [
        ("de", "der"),
        ("en", "the"),
    ]
    assert all(sum(profile.class_shares) == pytest.approx(1) for profile in references)


def test_profiles_are_robust_to_spam_in_a_third_of_texts(spark):
    rng = random.Random(5)
    clean_rows = [("en", generate_prose(rng, 300)) for _ in range(40)]
    docs = table(
        spark,
        clean_rows
        + [("en", generate_prose(rng, 100) + " buy now" * 300) for _ in range(20)],
    )
    assert_same_rows(
        evaluate_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select("lang", "text"),
        clean_rows,
    )


def test_distances_match_jensen_shannon(spark, references):
    text, en_profile = generate_prose(random.Random(2), 200) + " 42 € #", references[1]
    (row,) = evaluate_quality(table(spark, [("en", text)]), references).collect()
    class_shares = [
        len(re.findall(pattern, text)) / len(text)
        for pattern in (" ", "[a-z]", "[A-Z]", "[0-9]", "[.]", "[€#]")
    ]
    word_shares = [
        text.lower().split().count(word) / row.n_words for word in en_profile.words
    ]
    word_distributions = [
        [*shares, 1 - sum(shares)] for shares in (word_shares, en_profile.word_shares)
    ]
    assert row.class_distance == pytest.approx(
        distance(class_shares, en_profile.class_shares)
    )
    assert row.word_distance == pytest.approx(distance(*word_distributions))


def test_classifies_unicode_characters_across_scripts(spark):
    char_classes = " \t\n\r", "aßµÿªжー漢\u0301", "AÞЖǅ", "7²٣", ".«¿、", "#×÷€\xa0🙂"
    text = "".join(char_classes) * 10
    uniform_dist = [1 / len(char_classes)] * len(char_classes)
    (row,) = evaluate_quality(
        table(spark, [("any", text)]),
        [LanguageProfile("any", uniform_dist, [], [])],
        QualityThresholds(0, 100),
    ).collect()
    assert row.class_distance == pytest.approx(
        distance([10 * len(chars) / len(text) for chars in char_classes], uniform_dist)
    )
    with pytest.raises(ValueError):
        LanguageProfile("any", uniform_dist, ["so,"], [0.1])


def test_keeps_prose_and_drops_low_quality_text_for_any_language(spark, references):
    rng = random.Random(3)
    clean_rows = [
        (lang, generate_prose(rng, size))
        for lang in ("en", "de", None, "rare")
        for size in (20, 60, 99, 2000) * 5
    ]
    # Synthetic low-quality texts: all caps, symbols, numbers, and a word list with no stopwords.
    words = generate_prose(rng, 400).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(map(str, range(400))),
    ]
    low_quality_texts.append(" ".join(word for word in words if len(word) > 5))
    result_df = evaluate_quality(
        table(
            spark,
            clean_rows
            + [(lang, text) for text in low_quality_texts for lang in ("en", None)],
        ),
        references,
    )
    assert_same_rows(result_df.filter("kept").select("lang", "text"), clean_rows)


def test_skips_distance_checks_for_short_texts(spark, references):
    result_df = evaluate_quality(
        table(spark, [("en", "1 2 3"), ("en", "")]),
        references,
        QualityThresholds(min_words=0),
    )
    assert_same_rows(
        result_df.select("kept", "class_distance", "word_distance"),
        [(True, None, None)] * 2,
    )


def test_plan_has_no_python_udf_or_shuffle(spark, references):
    docs = spark.range(9).selectExpr("string(id) as text", "'en' as lang")
    plan = (
        evaluate_quality(docs, references)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_tables(spark):
    assert fit_language_profiles(table(spark, [])) == []
    assert evaluate_quality(table(spark, []), []).collect() == []
    assert (
        evaluate_quality(
            table(spark, [(None, generate_prose(random.Random(4), 99))]), []
        )
        .first()
        .kept
    )
