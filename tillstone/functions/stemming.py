"""English and Russian stemming as a Spark SQL expression.

English follows M. F. Porter, "An algorithm for suffix stripping" (1980); Russian follows the
published Snowball algorithm. Each is implemented as a chain of rewrite rules. Rules pass state to
later rules by inserting punctuation markers, which cannot occur in an input word.
"""

import re
from collections.abc import Iterable, Mapping
from functools import cache

from tillstone.functions.sqltext import let, literal

Rewrite = tuple[str, str]

# Porter steps 2 and 3: suffix -> replacement.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
# Porter step 4: suffixes removed from stems with measure m > 1. "ion" is also removed after s or t.
_FINAL_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize"
)

# Snowball Russian suffixes. In each pair, the first group matches only after а or я.
_GERUND = ("в вши вшись", "ив ивши ившись ыв ывши ывшись")
_PARTICIPLE = ("ем нн вш ющ щ", "ивш ывш ующ")
_VERB = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
)
_REFLEXIVE = "ся сь"
_ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
_NOUN = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"


def stem(word: str) -> str:
    """Return SQL that stems a lowercase word. Words that are neither English nor Russian are left unchanged.

    Each evaluation costs over a dozen regex matches, so batch jobs stem distinct words rather than every occurrence.
    """
    cases = (
        f"WHEN {_matches_alphabet('form', word_pattern)} THEN {_apply_rewrites('form', rewrites)}"
        for word_pattern, rewrites in _rewrites_by_language().items()
    )
    return let("form", word, f"CASE {' '.join(cases)} ELSE form END")


def stem_word(word: str) -> str:
    """Stem a single query word in Python, using the same rules as `stem` without planning a Spark query."""
    rewrites = next(
        (
            rewrites
            for word_pattern, rewrites in _rewrites_by_language().items()
            if re.fullmatch(word_pattern, word)
        ),
        [],
    )
    for pattern, replacement in rewrites:
        word = re.sub(pattern, re.sub(r"\$(\d)", r"\\g<\1>", replacement), word)
    return word


def is_stemmable(word: str) -> str:
    """Return a SQL predicate for whether a word is English or Russian, and so may differ from its stem."""
    return _matches_alphabet(word, _regex_alternation(_rewrites_by_language()))


def word_form_prefix(term: str) -> str:
    """Return a prefix shared by all words that stem to `term`, after normalizing ё to е.

    Stemming only truncates a word, except that it may rewrite the last remaining letter:
    hoping becomes hope, happy becomes happi, and possibility becomes possibl.
    """
    return term[:-1] if re.fullmatch("[a-z]+[eil]", term) else term


@cache
def _rewrites_by_language() -> dict[str, list[Rewrite]]:
    """Return each language's rewrite rules, keyed by the regex that matches its words."""
    return {"[a-z]{3,}": _english_rewrites(), "[а-яё]+": _russian_rewrites()}


def _matches_alphabet(word: str, word_pattern: str) -> str:
    return f"{word} RLIKE {literal(f'^{word_pattern}$')}"


def _apply_rewrites(word: str, rewrites: Iterable[Rewrite]) -> str:
    for pattern, replacement in rewrites:
        sql_function = (
            "replace" if re.fullmatch(r"[\w/]+", pattern) else "regexp_replace"
        )
        word = f"{sql_function}({word}, {literal(pattern)}, {literal(replacement)})"
    return word


def _regex_alternation(alternatives: str | Iterable[str]) -> str:
    return (
        "(?:"
        + "|".join(
            alternatives.split() if isinstance(alternatives, str) else alternatives
        )
        + ")"
    )


def _english_rewrites() -> list[Rewrite]:
    """Return the Porter rules. Y temporarily marks a consonant y, and + marks a removed -ed or -ing."""
    vowel, consonant = "[aeiouy]", "[^aeiouy/]"
    syllable = f".*?{vowel}{consonant}"
    short_stem = f"{consonant}+{vowel}[^aeiouywxY]"
    return [
        (f"(^|{vowel})y", "$1Y"),
        # Step 1a: plurals.
        ("(ss|i)es$|([^s])s$", "$1$2"),
        # Step 1b: -ed, -ing and -eed. After removing a suffix, restore a final e or undouble a consonant.
        (f"^(?!.*eed$)({consonant}*{vowel}.*)(?:ed|ing)$", "$1+"),
        (f"^((?>{syllable}).*ee)d$", "$1"),
        (rf"(at|bl|iz|^{short_stem})\+", "$1e"),
        (r"([^aeiouylsz])\1\+|\+", "$1"),
        # Step 1c: replace a final y with i.
        (f"^({consonant}*{vowel}.*)[yY]$", "$1i"),
        # Steps 2 to 4: replace or remove suffixes.
        *_replace_longest_suffix(_DOUBLE_SUFFIXES, syllable),
        *_replace_longest_suffix(_DERIVATIONAL_SUFFIXES, syllable),
        *_mark_longest_suffix([*_FINAL_SUFFIXES.split(), "(?<=[st])ion"], syllable * 2),
        ("/.*", ""),
        # Step 5: remove a final e and undouble a final l.
        (f"^(?!{short_stem}e$)((?>{syllable}).*)e$", "$1"),
        (f"^((?>{syllable * 2}).*)(?<=l)l$", "$1"),
        ("Y", "y"),
    ]


def _mark_longest_suffix(
    suffixes: Iterable[str], stem_prefix_pattern: str
) -> list[Rewrite]:
    """Return rules that wrap the longest matching suffix in slashes if the stem starts with `stem_prefix_pattern`."""
    return [
        (f"{_regex_alternation(suffixes)}$", "/$0/"),
        (f"^(?!(?>{stem_prefix_pattern}).*/.)(.*)/(.*)/", "$1$2"),
    ]


def _replace_longest_suffix(
    replacements: Mapping[str, str], stem_prefix_pattern: str
) -> list[Rewrite]:
    suffix_rewrites = [
        (f"/{suffix}/", replacement) for suffix, replacement in replacements.items()
    ]
    return _mark_longest_suffix(replacements, stem_prefix_pattern) + suffix_rewrites


def _russian_rewrites() -> list[Rewrite]:
    """Return the Snowball rules. Suffixes match only after the / following the first vowel; + marks a removed inflection."""
    vowel = "[аеиоуыэюя]"
    consonant = "[^аеиоуыэюя]"

    def build_suffix_pattern(after_a_or_ya: str, unconditional: str) -> str:
        return f"(?:(?<=[ая]){_regex_alternation(after_a_or_ya)}|{_regex_alternation(unconditional)})"

    return [
        ("ё", "е"),
        (f"^{consonant}*{vowel}?", "$0/"),
        # Step 1: remove a gerund suffix; otherwise any reflexive suffix, then an adjective, verb or noun suffix.
        (f"{build_suffix_pattern(*_GERUND)}$", "+"),
        (f"{_regex_alternation(_REFLEXIVE)}$", ""),
        (
            f"{build_suffix_pattern(*_PARTICIPLE)}?{_regex_alternation(_ADJECTIVE)}$",
            "+",
        ),
        (f"{build_suffix_pattern(*_VERB)}$", "+"),
        (f"{_regex_alternation(_NOUN)}$", "+"),
        # Steps 2 to 4: remove a final и, the derivational -ость, and the superlative, doubled н or soft sign.
        (r"и\+?$|\+", ""),
        (f"((?>/.*?{consonant}.*?{vowel}{consonant}).*)ость?$", "$1"),
        ("(?:(?<=н)н)?ейше?$|(?<=н)н$|ь$", ""),
        ("/", ""),
    ]
