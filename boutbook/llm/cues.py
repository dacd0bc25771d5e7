"""Learn which context words indicate that a candidate is personal data or a harmless value."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    split,
    str_to_map,
    transform,
)

HARMLESS = "harmless"
# Words are stemmed to a prefix of this length, so inflections and compounds match.
STEM_LENGTH = 6
# A cue must shift the log-odds by at least this much and meet the relevant z-score threshold.
MIN_EFFECT_SIZE = 0.7
PERSONAL_Z_THRESHOLD = 2.5
HARMLESS_Z_THRESHOLD = 1.5
# A full stop after a short abbreviation such as "Tel." or "Nr." is not a sentence boundary.
SENTENCE_END_PATTERN = r"(?:[!?]|(?<!\b\p{Lu}\p{L}{0,2})\.)\s+(?=\p{Lu})|\n\s*\n"


def extract_stems_before(context: Column) -> Column:
    """Return the word stems of the context's last sentence in reverse order."""
    return reverse(_extract_stems(element_at(split(context, SENTENCE_END_PATTERN), -1)))


def extract_stems_after(context: Column) -> Column:
    """Return the word stems up to the end of the sentence or line, or the next field label."""
    return _extract_stems(
        split(context, rf"{SENTENCE_END_PATTERN}|\n|[\p{{L}} ]+[:=]")[0]
    )


def _extract_stems(text: Column) -> Column:
    return regexp_extract_all(
        lower(text), lit(rf"(\p{{L}}{{1,{STEM_LENGTH}}})\p{{L}}*"), 1
    )


def lookup_cue_kinds(stems: Column, cues: Mapping[str, str]) -> Column:
    """Map each stem to the kind of personal data it indicates, ``HARMLESS``, or null."""
    cue_map = str_to_map(lit(",".join(f"{stem}:{kind}" for stem, kind in cues.items())))
    return transform(stems, lambda stem: cue_map[stem])


def learn_cues(
    contexts: Iterable[Sequence[str]],
    kinds: np.ndarray,
    labels: np.ndarray,
    baseline_probs: np.ndarray,
) -> dict[str, str]:
    """Find stems whose nearby candidates are personal data more or less often than expected.

    When ``baseline_probs`` comes from each candidate's format alone, this is a score test: a word
    is evaluated only on the cases where the format is ambiguous.
    """
    stats_by_stem = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    candidate_stats = np.stack(
        [labels - baseline_probs, baseline_probs * (1 - baseline_probs)], axis=1
    )
    for stems, kind, stats in zip(contexts, kinds.tolist(), candidate_stats):
        for stem in set(stems):
            stats_by_stem[stem][kind] += stats

    def is_significant(residual: float, variance: float, z_threshold: float) -> bool:
        return residual >= max(
            MIN_EFFECT_SIZE * variance, z_threshold * (variance + 1) ** 0.5
        )

    cues = {}
    for stem, stats_by_kind in sorted(stats_by_stem.items()):
        best_kind = max(stats_by_kind, key=lambda kind: stats_by_kind[kind][0])
        residual, variance = sum(stats_by_kind.values())
        if is_significant(*stats_by_kind[best_kind], PERSONAL_Z_THRESHOLD):
            cues[stem] = best_kind
        elif is_significant(-residual, variance, HARMLESS_Z_THRESHOLD):
            cues[stem] = HARMLESS
    return cues
