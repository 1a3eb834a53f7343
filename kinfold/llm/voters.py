"""Term extraction and the labelling functions (lexicons and regex patterns) that vote on toxicity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.llm.arrays import (
    SPACE_BYTE,
    to_binary_array,
    to_byte_buffer,
    range_parent_indices,
)

# Longer words are also indexed by prefixes of these lengths plus "*", so that one term covers their inflections.
STEM_LENGTHS = (0, 3, 4, 5, 6, 7)
WILDCARD = "*"
# Each distinct vote pattern is counted separately, so the number of possible patterns must stay small.
MAX_LABELLING_FUNCTIONS = 20


class Lexicon(NamedTuple):
    """Fires when at least ``min_words`` words of a text, and at least ``min_share`` of its words, match ``terms``."""

    terms: Sequence[str]
    min_words: int = 1
    min_share: float = 0.0


# Common abusive terms in English. Other languages are covered by lexicons mined from labelled documents.
LEXICONS = {
    "insults": Lexicon(
        (
            "cretin",
            "dumbass",
            "idiot",
            "idiot*",
            "imbecile",
            "loser",
            "moron",
            "scum",
            "stupid",
        )
    ),
    "contempt": Lexicon(
        ("despicable", "disgusting", "pathetic", "subhuman", "vermin", "worthless")
    ),
    "profanity": Lexicon(
        ("asshole", "bastard", "bitch", "bullshit", "fuck", "fuck*", "shit", "shitty")
    ),
}
PATTERNS = {
    "threat": r"(?i)\b(kill yourself|go to hell|shut up|drop dead|i('ll| will) (kill|hurt|beat) you)\b",
    "personal_attack": r"(?i)\byou('re| are)? (such |so )?(an? )?(idiot|moron|loser|fool|stupid|dumb|ugly|useless)\b",
    "masked_word": r"(?i)\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,}[^A-Za-z]+[A-Z]{3,}[^A-Za-z]+[A-Z]{3,}",
    "exclaiming": r"[!?]{2}",
}


class TermIndex:
    """Index of the words (lowercased alphanumeric runs) in a batch of texts, together with their stems."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]+", " "
            )
        )
        translation_table = bytes(
            code if code > 0x7F or chr(code).isalnum() else SPACE_BYTE
            for code in range(256)
        )
        normalised = to_binary_array(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )
        word_lists = pc.ascii_split_whitespace(normalised.view(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        self._rows = range_parent_indices(pc.list_value_length(word_lists).to_numpy())
        self._words = words.indices.to_numpy()
        lengths = pc.utf8_length(words.dictionary)
        self._forms = [pc.if_else(pc.greater(lengths, 0), words.dictionary, None)]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.dictionary, 0, length), "*", ""
            )
            self._forms.append(pc.if_else(pc.greater(lengths, length), stems, None))

    def distinct(self) -> pa.Array:
        """Return the distinct terms in the texts."""
        return pa.concat_arrays(self._forms).unique().drop_null()

    def counts(
        self, vocabulary: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term counts as arrays of row index, ``vocabulary`` index and count, ordered by row."""
        ids_by_form = (
            positions[self._words] for positions in self._positions(vocabulary)
        )
        packed_keys = np.concatenate(
            [(self._rows[ids >= 0] << 32) + ids[ids >= 0] for ids in ids_by_form]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return packed_keys >> 32, packed_keys & (2**32 - 1), counts

    def flags(self, term_masks: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """For each word with a term in ``term_masks``, return its row index and the bitwise OR of its terms' masks."""
        mask_table = np.array([*term_masks.values(), 0])
        flags = np.bitwise_or.reduce(
            [mask_table[positions] for positions in self._positions(list(term_masks))]
        )[self._words]
        return self._rows[flags > 0], flags[flags > 0]

    def sizes(self, texts: int) -> np.ndarray:
        """Return the number of words in each text."""
        is_word = self._forms[0].is_valid().to_numpy(zero_copy_only=False)
        return np.bincount(self._rows[is_word[self._words]], minlength=texts)

    def _positions(self, vocabulary: Sequence[str] | pa.Array) -> np.ndarray:
        """Return the ``vocabulary`` index of each form of each distinct word, or -1 if it is out of vocabulary."""
        indices = pc.index_in(
            pa.chunked_array(self._forms), pa.array(vocabulary, pa.string())
        )
        return indices.fill_null(-1).to_numpy().reshape(len(self._forms), -1)


@dataclass(frozen=True)
class LabellingFunctions:
    """A set of lexicons and RE2 patterns used as labelling functions. A pattern fires on any match."""

    lexicons: Mapping[str, Lexicon] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self):
        if not 0 < len(self.names) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be from 1 to {MAX_LABELLING_FUNCTIONS} voters, the mined lexicons included."
            )

    @property
    def names(self) -> list[str]:
        """Labelling function names in bit order, lexicons first."""
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with a bit set for each labelling function that fires."""
        term_index, term_masks, fired = TermIndex(texts), {}, []
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks |= {
                term: term_masks.get(term, 0) | 1 << bit for term in lexicon.terms
            }
        (rows, flags), word_counts = term_index.flags(term_masks), term_index.sizes(
            len(texts)
        )
        for bit, lexicon in enumerate(self.lexicons.values()):
            match_counts = np.bincount(rows, flags >> bit & 1, minlength=len(texts))
            fired.append(
                match_counts
                >= np.maximum(lexicon.min_words, lexicon.min_share * word_counts)
            )
        fired += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return pa.array(2 ** np.arange(len(fired)) @ np.array(fired))

    def unpacked(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the ``votes`` bitmasks into a binary matrix of shape (texts, labelling functions)."""
        return votes[:, None] >> np.arange(len(self.names)) & 1
