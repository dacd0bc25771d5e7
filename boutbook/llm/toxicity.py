"""Score toxicity with a weighted lexicon, using one Aho-Corasick pass over normalized text."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import MapType

from boutbook.llm.batches import apply_text_kernel
from boutbook.llm.calibration import sigmoid
from boutbook.llm.rows import with_struct_fields
from boutbook.schemas import DOUBLE, LONG, TEXT, record

# Cyrillic, Greek and Latin letters whose lowercase or uppercase form resembles the ASCII letter at
# the same index in HOMOGLYPH_REPLACEMENTS.
HOMOGLYPHS = "авекмнорстухіјѕԁαβεζηικμνορτυχıɡ"
HOMOGLYPH_REPLACEMENTS = "abekmhopctyxijsdabezhikmvoptuxig"
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_TABLE = str.maketrans("034578@$", "oeastbas")
# Characters that can represent either of two letters: the digit 1, and Greek capitals that look
# different from their lowercase forms.
AMBIGUOUS_CHARS = {"1": "il", "Ν": "vn", "Υ": "uy"}
AMBIGUOUS_CAPITAL_PATTERN = re.compile("([ΝΥ])")
# Scripts written without spaces, where each character counts as a word: Thai, Lao, Tibetan,
# Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_PATTERN = (
    "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U000323af]"
)
LEETSPEAK_PATTERN = re.compile("[0-9@$]+")
# Harmless phrases that contain an insult and would otherwise be false positives.
ALLOWED_PHRASES = (
    "clown fish",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
SCORE_SCHEMA = record(score=DOUBLE, n_words=LONG, hits=MapType(TEXT, LONG))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A term is a word or phrase; a trailing ``*`` prefix-matches its last word.

    A text's log-odds are ``bias`` plus the summed weights of its hits, with that sum scaled by
    ``pivot_words / (pivot_words + n_words)``. Hits within a phrase in ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    pivot_words: float = 250.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


class TextNormalizer(dict):
    """Normalizes obfuscated text, acting as a lazily populated ``str.translate`` table."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if char in HOMOGLYPHS:
            char = HOMOGLYPH_REPLACEMENTS[HOMOGLYPHS.index(char)]
        if char in AMBIGUOUS_CHARS or category[0] in "LM":
            self[code_point] = (
                f" {char} " if re.match(UNSPACED_SCRIPT_PATTERN, char) else char
            )
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]

    def spelling(self, text: str) -> str:
        """Normalize text to single-spaced lowercase words, leaving ``AMBIGUOUS_CHARS`` unresolved.

        Accents are preserved because they can change a word's meaning.
        """
        parts = AMBIGUOUS_CAPITAL_PATTERN.split(unicodedata.normalize("NFKC", text))
        parts[::2] = map(str.casefold, parts[::2])
        return " ".join(
            LEETSPEAK_PATTERN.sub(_decode_leetspeak, "".join(parts))
            .translate(self)
            .split()
        )

    def words(self, text: str) -> list[str]:
        """Split :meth:`spelling` into words, mapping ambiguous characters to their first option."""
        normalized = self.spelling(text)
        for char, (primary, _) in AMBIGUOUS_CHARS.items():
            normalized = normalized.replace(char, primary)
        return normalized.split()


def _collapse_ambiguous_chars(text: str) -> str:
    """Map each ambiguous character and both of its options to one letter, so either can match."""
    for char, (primary, alternate) in AMBIGUOUS_CHARS.items():
        text = text.replace(char, primary).replace(alternate, primary)
    return text


def _matches_spelling(text: str, pattern: str) -> bool:
    return all(
        expected in AMBIGUOUS_CHARS.get(char, char)
        for char, expected in zip(text, pattern)
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter, but symbols only before one, since they often end words."""
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(LEETSPEAK_TABLE)
    if run.string[run.start() - 1 : run.start()].isalpha():
        return run[0].rstrip("@$").translate(LEETSPEAK_TABLE) + " "
    return " "


def normalize_text() -> Column:
    """Normalize each row's ``text`` for lexicon matching, with single spaces between words."""

    def kernel(texts: pa.Array) -> list:
        return [
            [
                " ".join(words)
                for words in map(TextNormalizer().words, texts.to_pylist())
            ]
        ]

    return apply_text_kernel(lambda: kernel, record(folded=TEXT))["folded"]


class _Scorer:
    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(term, counts_as=term)
        for phrase in lexicon.exceptions:
            self._add(phrase, counts_as=None)
        self._automaton.make_automaton()

    def _add(self, term: str, counts_as: str | None) -> None:
        if normalized := " ".join(self._folding.words(term)):
            pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
            candidates = self._automaton.get(_collapse_ambiguous_chars(pattern), {})
            self._automaton.add_word(
                _collapse_ambiguous_chars(pattern), candidates | {pattern: counts_as}
            )

    def __call__(self, texts: pa.Array) -> list:
        word_counts, hits = [], []
        for normalized in map(self._folding.spelling, texts.to_pylist()):
            word_counts.append(normalized.count(" ") + bool(normalized))
            hits.append(Counter(self._hits(f" {normalized} ")))
        weights = self._lexicon.weights
        pivot = self._lexicon.pivot_words
        totals = [
            sum(weights[term] * count for term, count in term_counts.items())
            for term_counts in hits
        ]
        scores = sigmoid(
            self._lexicon.bias
            + np.array(totals) * pivot / (pivot + np.array(word_counts))
        )
        return [
            scores,
            word_counts,
            [list(term_counts.items()) for term_counts in hits],
        ]

    def _hits(self, text: str) -> Iterable[str]:
        matches, allowed_positions = [], set()
        for end_index, candidates in (
            self._automaton.iter(_collapse_ambiguous_chars(text))
            if self._automaton
            else ()
        ):
            for pattern, term in candidates.items():
                start = end_index + 1 - len(pattern)
                if not _matches_spelling(text[start : end_index + 1], pattern):
                    continue
                positions = range(start + 1, start + len(pattern.rstrip()))
                if term is None:
                    allowed_positions.update(positions)
                else:
                    matches.append((term, positions))
        return (
            term
            for term, positions in matches
            if not allowed_positions.issuperset(positions)
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``n_words``, and per-term match counts in ``hits``.

    Only ``text`` is read, and it is not truncated. A text with no hits, including null or empty
    text, gets the lexicon's lowest score. Empty input returns no rows. Duplicate rows and columns
    with other names pass through, and nothing is shuffled.
    """
    return with_struct_fields(
        docs,
        apply_text_kernel(lambda: _Scorer(lexicon), SCORE_SCHEMA),
        SCORE_SCHEMA.names,
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Keep documents that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(
        apply_text_kernel(lambda: _Scorer(lexicon), SCORE_SCHEMA)["score"] < threshold
    )
