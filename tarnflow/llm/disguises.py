"""Normalize common identifier obfuscations with a cascade of transducers, tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic letters, Greek letters and punctuation that look like ASCII but that Unicode normalization does not convert.
HOMOGLYPHS = dict(
    [
        *zip(
            "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ",
            "ABEKMHOPCTYXSIJaeopcyxsijhdqw",
            strict=True,
        ),
        *zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu", strict=True),
        *zip("−。", "-.", strict=True),
    ]
)


class Transducer(NamedTuple):
    """Rewrite rule that replaces the first capture group of each `pattern` match with `output(group)`."""

    pattern: re.Pattern[str]
    output: Callable[[str], str]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else HOMOGLYPHS.get(normalized, character)


def _word_to_digit(spelled: str) -> str:
    return str(DIGIT_WORDS.index(spelled.rstrip(", -").lower()))


def _make_transducer(pattern: str, output: Callable[[str], str] | str) -> Transducer:
    return Transducer(
        re.compile(pattern, re.IGNORECASE | re.ASCII),
        output if callable(output) else lambda _: output,
    )


def _bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


_DIGIT_WORD = rf"(?:{'|'.join(DIGIT_WORDS)})\b"
_DOT = rf"(?:{_bracketed_pattern('dot|[.]')}| dot |&#46;)"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_DOMAIN_LABELS = rf"{_DOMAIN_LABEL}(?:(?:\.|{_DOT}){_DOMAIN_LABEL}){{0,8}}"
_TOP_LEVEL_DOMAIN = r"[a-z]{2,63}+(?![\w@-])"

NORMALIZATION_RULES = (
    # Skip accented Latin-1 letters, which are common and are not used as homoglyphs.
    _make_transducer(r"([^\x00-\x7f\xc0-\xff])", _normalize_character),
    _make_transducer(
        rf"\b({_DIGIT_WORD}(?:(?:, |[ -])(?={_DIGIT_WORD}))?)", _word_to_digit
    ),
    _make_transducer(r"\b(plus ?)(?=\d)", "+"),
    _make_transducer(rf"({_bracketed_pattern('at|@')}| @ |&#64;|%40)", "@"),
    # Treat a bare "at" as prose unless a dot is also obfuscated or the preceding token is clearly an email local part.
    _make_transducer(
        rf"( at )(?!(?:the|a) )(?={_DOMAIN_LABELS}{_DOT}{_TOP_LEVEL_DOMAIN})", "@"
    ),
    _make_transducer(
        rf"(?<![\w.%+@-])[a-z]++[\d._+][\w.+-]*+(?<!\.)( at )(?={_DOMAIN_LABELS}\.{_TOP_LEVEL_DOMAIN})",
        "@",
    ),
    _make_transducer(rf"({_DOT}| \. )(?=\w)", "."),
)


class NormalizedText:
    """Text normalized by a cascade of transducers, with spans that can be mapped back to the source."""

    def __init__(
        self, source: str, transducers: tuple[Transducer, ...] = NORMALIZATION_RULES
    ) -> None:
        self.text = source
        self._steps: list[list[_Edit]] = []
        for transducer in transducers:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the span of the source text that corresponds to `text[start:end]`."""
        for edits in reversed(self._steps):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        chunks, edits, cursor, shift = [], [], 0, 0
        for match in transducer.pattern.finditer(self.text):
            replacement = transducer.output(match[1])
            if replacement != match[1]:
                start, end = match.span(1)
                chunks += [self.text[cursor:start], replacement]
                edits.append(
                    _Edit(start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        if edits:
            self.text = "".join([*chunks, self.text[cursor:]])
            self._steps.append(edits)


def _map_to_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map a character position in one transducer's output to the corresponding span in its input."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
