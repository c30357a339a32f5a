"""Column expressions for cleaning post text and splitting it into words.

Every stage is a ``Column -> Column`` function built only from Spark's
built-in string functions, so it runs inside whole-stage codegen on the
executors and never calls Python per row.  The stages are meant to run in the
order of :data:`CLEANING_STAGES`; each one also works on its own.

The character classes are spelled out explicitly instead of relying on
``\\s`` or ``\\w``, whose meaning differs between regex engines: Java's are
ASCII-only, the export's cleaning rules are Unicode-aware.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace: the characters Python's str.split() and \s treat as spaces.
WS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# A word character: any Unicode letter or number, or the underscore.
WORD = r"[\p{L}\p{N}_]"

# Web links: a scheme or "www." followed by everything up to the next space.
URL_PATTERN = rf"(?:https?://|www\.)[^{WS}]+"
# Single-line markup tags, and lower-case or numeric character entities.
HTML_PATTERN = r"<[^>\n]*>|&(?:[a-z0-9]++|#[0-9]{1,6}|#x[0-9a-f]{1,6});"
# @mentions, and links with any other scheme.  The second branch may only
# start where a run of word characters starts (or where the previous match
# ended); a match starting inside a run could never succeed where the run's
# start failed, and skipping those starts keeps long unbroken words linear.
MENTION_PATTERN = rf"@[A-Za-z0-9_]+|(?:\G|(?<!{WORD})){WORD}++://[^{WS}]+"
# Hashtags: '#' followed by a run of word characters.
HASHTAG_PATTERN = rf"#{WORD}+"
# Emoji and every other code point from U+24C2 up (CJK included).
EMOJI_PATTERN = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+"
# Unicode decimal digits (general category Nd).
DIGITS_PATTERN = r"\p{Nd}+"
# Anything but ASCII letters, ASCII digits and whitespace.
NON_ALNUM_PATTERN = rf"[^a-zA-Z0-9{WS}]"
WS_RUN_PATTERN = rf"[{WS}]+"
# The 32 ASCII punctuation characters.
PUNCTUATION = string.punctuation
# Words shorter or longer than this are dropped by the last stage.
MIN_WORD_LENGTH = 3
MAX_WORD_LENGTH = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete http://, https:// and www. links up to the next whitespace."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_html(c: Column | str) -> Column:
    """Delete single-line tags and lower-case or numeric entities (not decoded)."""
    return F.regexp_replace(_col(c), HTML_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete @mentions and any remaining scheme://links."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_hashtags(c: Column | str) -> Column:
    """Replace each #hashtag with one space; a bare '#' (as in C#) stays."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, " ")


def strip_emoji(c: Column | str) -> Column:
    """Replace each run of emoji or other high code points with one space."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, " ")


def strip_digits(c: Column | str) -> Column:
    """Replace each run of Unicode decimal digits with one space."""
    return F.regexp_replace(_col(c), DIGITS_PATTERN, " ")


def lowercase_text(c: Column | str) -> Column:
    """Full Unicode lower-casing, independent of the JVM locale."""
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def strip_non_alphanumeric(c: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits and whitespace."""
    return F.regexp_replace(_col(c), NON_ALNUM_PATTERN, "")


def fix_dotted_i(c: Column | str) -> Column:
    """Turn 'i' followed by U+0307 (combining dot above) into a plain 'i'."""
    return F.replace(_col(c), F.lit("i̇"), F.lit("i"))


def collapse_whitespace(c: Column | str) -> Column:
    """Trim and turn every whitespace run into one ASCII space."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN_PATTERN, " "))


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters."""
    return F.translate(_col(c), PUNCTUATION, "")


def filter_word_length(
    c: Column | str, lo: int = MIN_WORD_LENGTH, hi: int = MAX_WORD_LENGTH
) -> Column:
    """Keep words of ``lo`` to ``hi`` code points, rejoined by single spaces."""
    words = F.split(_col(c), WS_RUN_PATTERN)
    kept = F.filter(words, lambda w: (F.length(w) >= lo) & (F.length(w) <= hi))
    return F.array_join(kept, " ")


Stage = Callable[[Column], Column]

# The cleaning chain, in the order it must run.
CLEANING_STAGES: tuple[Stage, ...] = (
    strip_urls,
    strip_html,
    strip_mentions,
    strip_hashtags,
    strip_emoji,
    strip_digits,
    lowercase_text,
    strip_non_alphanumeric,
    fix_dotted_i,
    collapse_whitespace,
    strip_punctuation,
    filter_word_length,
)

STAGES_BY_NAME: dict[str, Stage] = {s.__name__: s for s in CLEANING_STAGES}


# Non-ASCII characters whose lower-case form contains an ASCII letter, and
# that letter: U+0130 (capital I with dot above) and U+212A (Kelvin sign).
# Every other non-ASCII character lower-cases to non-ASCII text.
ASCII_LOWER_FROM = "\u0130\u212a"
ASCII_LOWER_TO = "ik"
_KEPT_WORD_PATTERN = (
    rf"(?<![a-z0-9])[a-z0-9]{{{MIN_WORD_LENGTH},{MAX_WORD_LENGTH}}}(?![a-z0-9])"
)


def _clean_text_fused(c: Column) -> Column:
    """The full chain, rewritten to do the same work faster.

    After lower-casing, the chain deletes every non-ASCII character, so the
    only non-ASCII input that can leave a trace is one whose lower-case form
    holds an ASCII letter (:data:`ASCII_LOWER_FROM`).  Mapping those two,
    deleting the rest and then lower-casing ASCII letters gives the same text
    as full Unicode lower-casing followed by the deletion, without Spark's
    slow non-ASCII case mapping.  What is left holds only ASCII letters,
    digits and whitespace: the dotted-i fix and the punctuation stage have
    nothing to change, and the word-length stage splits on whitespace runs
    and drops empty pieces itself, so whitespace collapsing is implied.
    The equivalence is checked against the literal composition on real data.
    """
    x = c
    for stage in (strip_urls, strip_html, strip_mentions, strip_hashtags, strip_emoji, strip_digits):
        x = stage(x)
    x = F.translate(x, ASCII_LOWER_FROM, ASCII_LOWER_TO)
    x = strip_non_alphanumeric(x)
    x = F.translate(x, string.ascii_uppercase, string.ascii_lowercase)
    # Only ASCII letters, digits and whitespace remain, so the kept words are
    # exactly the maximal letter-or-digit runs of allowed length.
    return F.array_join(F.regexp_extract_all(x, F.lit(_KEPT_WORD_PATTERN), 0), " ")


def clean_text_stepwise(c: Column | str, steps: Sequence[Stage | str] | None = None) -> Column:
    """Compose the cleaning stages literally, one after the other."""
    out = _col(c)
    for step in CLEANING_STAGES if steps is None else steps:
        fn = STAGES_BY_NAME[step] if isinstance(step, str) else step
        out = fn(out)
    return out


def clean_text(c: Column | str, steps: Sequence[Stage | str] | None = None) -> Column:
    """Clean text with the cleaning stages.

    ``steps`` defaults to the full chain, which runs in its faster equivalent
    form; entries may be stage names or any ``Column -> Column`` callable,
    applied in the given order.
    """
    if steps is None or tuple(
        STAGES_BY_NAME[s] if isinstance(s, str) else s for s in steps
    ) == CLEANING_STAGES:
        return _clean_text_fused(_col(c))
    return clean_text_stepwise(c, steps)


def apply_stage(df: DataFrame, stage: Stage | str, cols: Sequence[str]) -> DataFrame:
    """Rewrite ``cols`` of ``df`` with one cleaning stage (nulls stay null)."""
    fn = STAGES_BY_NAME[stage] if isinstance(stage, str) else stage
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def clean_columns(
    df: DataFrame, cols: Sequence[str], steps: Sequence[Stage | str] | None = None
) -> DataFrame:
    """Rewrite ``cols`` of ``df`` with the whole cleaning chain in one projection."""
    return df.withColumns({c: clean_text(F.col(c), steps) for c in cols})


# ---------------------------------------------------------------- tokenizers


def words_by_whitespace_run(c: Column | str) -> Column:
    """Array of the pieces between whitespace runs, with Java ``String.split``
    edge cases: trailing whitespace yields no empty piece, a text of only
    whitespace yields no piece, and the empty text yields one empty piece."""
    col = _col(c)
    trimmed = F.regexp_replace(col, r"\s+\z", "")
    return F.when(col.rlike(r"\A\s+\z"), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )


def words_by_delimiters(c: Column | str) -> Column:
    """Array of the maximal runs of characters other than space, tab, CR, LF
    and form feed; never contains an empty word."""
    return F.regexp_extract_all(_col(c), F.lit(r"[^ \t\n\r\f]+"), 0)


def words_by_unicode_whitespace(c: Column | str) -> Column:
    """Array of the maximal runs of characters outside the Unicode whitespace set."""
    return F.regexp_extract_all(_col(c), F.lit(f"[^{WS}]+"), 0)


def word_count(c: Column | str) -> Column:
    """Number of single-space separated pieces (the empty text counts as one)."""
    return F.size(F.split(_col(c), " "))
