"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from leadloom.llm.corpus import WHITE_SPACE, let, sanitized_text, words


class QualityRule(NamedTuple):
    """A count, or its ratio to the count `per`, must lie from `least` to `most`, both included."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# Frequent function words of English, French, German and Spanish, a language to a line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦", "▪")
_REPEAT_WINDOW = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, all counts, the names of the ``failed_rules``, and whether it is kept.

    Each row is judged alone on its whole text, so repeated rows and null ids come back as they
    are, and other columns play no part. A null text is empty. A ratio to zero breaks no rule, and
    neither does a value that equals a threshold.
    """
    counted = docs.select(
        "doc_id", text_counts(sanitized_text(), stop_words).alias("counts")
    )
    failed = failed_rules(col("counts"), rules).alias("failed_rules")
    return counted.select(
        "doc_id", "counts.*", failed, (size(failed) == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    failed = let(
        text_counts(sanitized_text(), stop_words),
        lambda counts: failed_rules(counts, rules),
    )
    return docs.filter(size(failed) == 0)


def failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """The names of the rules that a struct of counts breaks, in the order of the table."""
    verdicts = []
    for rule in rules:
        value = try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))
        verdicts.append(when((value < rule.least) | (value > rule.most), rule.name))
    return array_compact(array(*verdicts).cast("array<string>"))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of the counts that rules can name. Lines count only if they hold a word."""

    def count(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(parts.text, lit(_SYMBOL)),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_ngram_words(parts.words),
            "n_stop_words": _count_matching(
                parts.words, lambda word: lower(word).isin(*stop_words)
            ),
            "n_lines": size(parts.lines),
            "n_bullet_lines": _count_matching(parts.lines, _has_bullet),
            "n_ellipsis_lines": _count_matching(parts.lines, _has_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split(whole: Column) -> Column:
        lines = F.filter(
            F.split(whole, "\n"), lambda line: _trim_whitespace(line) != ""
        )
        return struct(
            whole.alias("text"), words(whole).alias("words"), lines.alias("lines")
        )

    return let(let(text, split), count)


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """How many words lie in a window that the text has more than once.

    Sorting numbers is far cheaper than sorting strings. So each window is first a hash above its
    place in one number, and only those whose hash comes twice are compared by their words.
    """

    def window_at(place: Column) -> list[Column]:
        return [all_words[place + step] for step in range(_REPEAT_WINDOW)]

    def spelled_out(packed: Column) -> Column:
        place = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window_at(place)).alias("words"), place.alias("place")
        )

    places = sequence(lit(0), size(all_words) - _REPEAT_WINDOW)
    hashed = transform(places, lambda at: shiftleft(xxhash64(*window_at(at)), 32) + at)
    suspects = _keep_duplicates(hashed, lambda packed: shiftright(packed, 32))
    repeated = _keep_duplicates(
        transform(suspects, spelled_out), lambda window: window.words
    )
    covered = transform(
        repeated.place, lambda at: sequence(at, at + (_REPEAT_WINDOW - 1))
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(all_words) > _REPEAT_WINDOW, n_covered).otherwise(0)


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries that share their key, the leading part of their order, with another."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (key(entry) == key(get(ordered, at - 1)))
            | (key(entry) == key(get(ordered, at + 1))),
        )

    return let(sort_array(entries), beside_a_twin)


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def _has_bullet(line: Column) -> Column:
    return left(_trim_whitespace(line), lit(1)).isin(*_BULLETS)


def _has_ellipsis(line: Column) -> Column:
    return let(
        _trim_whitespace(line), lambda bare: bare.endswith("...") | bare.endswith("…")
    )


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE.decode()))
