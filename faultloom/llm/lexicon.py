"""Abusive-word lexicons: a short built-in list, and one learned from labelled texts in any language."""

import math
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultloom.llm.words import Words, is_run_start, slice_by_bytes

# Common English insults and expletives.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "creep",
    "cretin",
    "crap",
    "dimwit",
    "disgusting",
    "dumb",
    "filth",
    "fool",
    "freak",
    "fuck",
    "fucking",
    "garbage",
    "hateful",
    "idiot",
    "idiotic",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "prick",
    "scum",
    "scumbag",
    "shit",
    "stupid",
    "trash",
    "ugly",
    "useless",
    "vermin",
    "worthless",
)

# Map leetspeak characters to letters and strip separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[0-9@$!*]+\pL|^[0-9]\pL{{3}}|^(\pL[._-]){{2,}}\pL$|{_REPEATED_LETTER_PATTERN}"
)
_STEM_LENGTHS = range(3, 9)
# Minimum gain (weighted coverage of toxic texts times precision) required to select a term.
_MIN_GAIN = 0.75


def normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate ("1d1ot", "fooool"). Return the words and an obfuscation mask."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), string.punctuation + "¡¿«»“”‘’…")
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalised = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return normalised, is_obfuscated.to_numpy(zero_copy_only=False)


def _candidate_terms(words: pa.Array) -> list[pa.Array]:
    """Return each word's candidate terms: a prefix of each stem length, and the whole word with a trailing space."""
    whole_words = pc.utf8_replace_slice(words, 2**31, 2**31, " ")
    return [
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS),
        whole_words,
    ]


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate abuse. Terms with a trailing space match whole words; all others match as prefixes."""

    terms: tuple[str, ...] = ()

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the normalised words that match the lexicon."""
        lexicon_terms = pa.array(self.terms, words.type)
        return np.any(
            [
                pc.is_in(terms, lexicon_terms).to_numpy(zero_copy_only=False)
                for terms in _candidate_terms(words)
            ],
            axis=0,
        )


class LexiconLearner:
    """Learns terms that predict toxicity from labelled texts.

    A term qualifies if it is significantly overrepresented in toxic texts, after correcting for multiple comparisons,
    and rare in clean texts. Qualifying terms are selected greedily by weighted coverage. A text is down-weighted each
    time it is matched, which excludes harmless rare words from heavily duplicated toxic texts.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self._toxic = labels == 1
        text_ids, words = zip(
            *(
                _distinct_normalised_words(texts[chunk], chunk.start)
                for chunk in slice_by_bytes(texts)
            ),
            strict=True,
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        self._texts = np.concatenate(text_ids)
        self._forms = encoded.indices.to_numpy()
        terms = pa.concat_arrays(
            _candidate_terms(encoded.dictionary)
        ).dictionary_encode()
        self._terms = terms.dictionary
        # One row per term type and one column per word. Short words repeat a term across rows, so count it only once.
        self._term_of = terms.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
        self._counts_once = np.diff(self._term_of, axis=0, prepend=-1) != 0

    def learn(
        self,
        train_mask: np.ndarray,
        min_precision: float = 2 / 3,
        max_terms: int = 1_000,
    ) -> Lexicon:
        """Learn a lexicon from the texts selected by ``train_mask``."""
        class_masks = train_mask & self._toxic, train_mask & ~self._toxic
        word_counts = [
            np.bincount(self._forms, mask[self._texts], self._term_of.shape[1])
            for mask in class_masks
        ]
        if not all(counts.any() for counts in word_counts):
            return Lexicon()
        n_toxic, n_clean = (
            np.bincount(self._term_of.ravel(), (counts * self._counts_once).ravel())
            for counts in word_counts
        )
        base_rate = word_counts[0].sum() / sum(word_counts).sum()
        expected = (n_toxic + n_clean) * base_rate, (n_toxic + n_clean) * (
            1 - base_rate
        )
        is_significant = sum(
            map(_log_likelihood_ratio, (n_toxic, n_clean), expected)
        ) >= math.log(np.count_nonzero(n_toxic))
        is_eligible = is_significant & (
            n_toxic >= max(min_precision, base_rate) * (n_toxic + n_clean)
        )

        eligible_matches = is_eligible[self._term_of] & self._counts_once
        occurrence_mask = (
            eligible_matches.any(axis=0)[self._forms]
            & (train_mask & self._toxic)[self._texts]
        )
        text_ids = self._texts[occurrence_mask]
        word_ids = self._forms[occurrence_mask]
        candidates, candidate_indices = np.unique(
            self._term_of[:, word_ids], return_inverse=True
        )
        precision = n_toxic[candidates] / (n_toxic + n_clean)[candidates]
        unmatched = eligible_matches[:, word_ids]
        weights = np.ones(len(train_mask))
        selected_terms = []
        while unmatched.any() and len(selected_terms) < max_terms:
            gains = (
                np.bincount(
                    candidate_indices.ravel(), (weights[text_ids] * unmatched).ravel()
                )
                * precision
            )
            # Break ties by taking the last term, which is the longest and least prone to false positives.
            best = np.flatnonzero(gains == gains.max())[-1]
            if gains[best] < _MIN_GAIN:
                break
            selected_terms.append(self._terms[candidates[best]].as_py())
            matched = (candidate_indices == best).any(axis=0)
            weights[text_ids[matched]] /= 2
            unmatched[:, matched] = False
        return Lexicon(tuple(selected_terms))


def _log_likelihood_ratio(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return found * np.log(
        np.divide(found, expected, out=np.ones_like(found), where=found > 0)
    )


def _distinct_normalised_words(
    texts: pa.Array, start_index: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct (text index, normalised word) pairs, numbering texts from ``start_index``."""
    words = Words.of(texts)
    encoded = normalise_words(words.vocabulary)[0].dictionary_encode()
    pairs = np.sort(
        (words.owners() + start_index) << 32 | encoded.indices.to_numpy()[words.codes]
    )
    pairs = pairs[is_run_start(pairs)]
    return (pairs >> 32).astype(np.int32), encoded.dictionary.take(
        pairs.astype(np.int32)
    )
