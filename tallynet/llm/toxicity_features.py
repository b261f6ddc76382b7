"""Dense features for toxicity classification. Each distinct word is analysed once per block, not per occurrence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallynet.llm.words import Words

# Common insults, profanity and threats in English, German, French and Spanish.
SEED_LEXICON = """
    arse ass asshole bastard bitch bullshit crap creep cretin cunt dickhead disgusting dumb dumbass filth fool freak
    fuck fucker fucking idiot idiots imbecile jerk kys loser losers moron morons pathetic prick scum scumbag shit slut
    stfu stupid twat ugly vermin wanker whore worthless
    abschaum arschloch depp dreckskerl dummkopf hurensohn miststück scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé imbécile merde ordure putain salaud salope
    cabrón estúpida estúpido gilipollas idiota imbécil mierda pendejo puta subnormal
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros
""".split()

# Character substitutions used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5, 6, 7)
FEATURE_NAMES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("any", "seed", "mined")
        for metric in ("count", "density", "variety")
    ),
    *(
        "second_person_density",
        "second_person_proximity",
        "capitals",
        "exclamations",
        "punctuation",
    ),
    *("obfuscation", "log_words"),
)
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#_.]+\pL"


class Vocabulary:
    """A block's dictionary-encoded words, with the normalized form of each distinct spelling."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self.owners = self.words.owners
        encoded = self.words.strings().dictionary_encode()
        self.spelling = encoded.indices.to_numpy().astype(np.int64)
        self.spellings = encoded.dictionary
        trimmed = pc.utf8_trim(pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION + "$@")
        self.obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        translation_table = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("*#_."))
        deobfuscated = [
            word.translate(translation_table)
            for word in trimmed.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            trimmed, self.obfuscated, pa.array(deobfuscated, pa.string())
        )

    def terms(self) -> pa.Array:
        """Return candidate lexicon terms: normalized words with a trailing space, then their stems, by stem length."""
        terminated = pc.binary_join_element_wise(self.plain, "", " ")
        return pa.concat_arrays(
            [
                terminated,
                *(
                    pc.utf8_slice_codeunits(terminated, 0, length)
                    for length in STEM_LENGTHS
                ),
            ]
        )

    def term_numbers(self, lexicon: pa.Array) -> np.ndarray:
        """Return the lexicon index (-1 if absent) for each term type (rows) and spelling (columns)."""
        term_ids = pc.index_in(self.terms(), lexicon).fill_null(-1).to_numpy()
        return term_ids.reshape(1 + len(STEM_LENGTHS), len(self.spellings))

    def hits_per_text(
        self, term_ids: np.ndarray, max_hits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (text index, term id) pairs, keeping at most ``max_hits`` occurrences of each pair.

        ``term_ids`` has one column per spelling, with -1 for no match.
        """
        word_term_ids = term_ids[:, self.spelling]
        pairs = np.sort((self.owners << 32 | word_term_ids)[word_term_ids >= 0])
        return np.divmod(
            pairs[pairs != np.append(np.full(max_hits, -1), pairs)[: len(pairs)]],
            1 << 32,
        )

    def places(self, spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by the mask."""
        return np.flatnonzero(np.asarray(spelling_mask, bool)[self.spelling])


def toxicity_features(texts: pa.Array, mined_lexicon: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURE_NAMES` order."""
    vocab = Vocabulary(texts)
    word_counts = np.maximum(vocab.words.counts, 1)

    def count_matches(spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            vocab.owners[vocab.places(spelling_mask)], minlength=len(texts)
        )

    seed_ids = pc.index_in(vocab.plain, pa.array(SEED_LEXICON)).fill_null(-1).to_numpy()
    mined_ids = vocab.term_numbers(mined_lexicon).max(axis=0)
    combined_ids = np.where(mined_ids >= 0, mined_ids + len(SEED_LEXICON), seed_ids)
    columns = []
    for term_ids in (combined_ids, seed_ids, mined_ids):
        hits = count_matches(term_ids >= 0)
        distinct_hit_rows = vocab.hits_per_text(term_ids[None], 1)[0]
        columns += [
            hits,
            hits / word_counts,
            np.bincount(distinct_hit_rows, minlength=len(texts)),
        ]

    is_pronoun = pc.is_in(vocab.plain, pa.array(SECOND_PERSON))
    columns += [
        count_matches(is_pronoun) / word_counts,
        _insult_pronoun_proximity(
            vocab, vocab.places(combined_ids >= 0), vocab.places(is_pronoun)
        ),
    ]
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocab.spellings), pc.greater(pc.binary_length(vocab.plain), 2)
    )
    has_punctuation = pc.invert(pc.utf8_is_alnum(vocab.spellings))
    rates = [
        count_matches(mask) / word_counts
        for mask in (
            is_all_caps,
            pc.ends_with(vocab.spellings, "!"),
            has_punctuation,
            vocab.obfuscated,
        )
    ]
    return np.column_stack([*columns, *rates, np.log1p(vocab.words.counts)])


def _insult_pronoun_proximity(
    vocab: Vocabulary, insults: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between a lexicon hit and a second-person pronoun.

    The value is 0 if the text lacks either one.
    """
    proximity = np.zeros(len(vocab.words.counts))
    if len(pronouns):
        next_idx = np.searchsorted(pronouns, insults)
        for neighbour in (
            pronouns[np.maximum(next_idx - 1, 0)],
            pronouns[np.minimum(next_idx, len(pronouns) - 1)],
        ):
            in_same_text = vocab.owners[neighbour] == vocab.owners[insults]
            np.maximum.at(
                proximity,
                vocab.owners[insults],
                in_same_text / np.maximum(np.abs(neighbour - insults), 1),
            )
    return proximity
