"""Reference implementation of HTML stripping, tokenization and stemming, used to verify the Spark expressions."""

import regex

_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'", "nbsp": " "}
WORD_PATTERN = regex.compile(r"[\p{L}\p{N}_]+")


def strip_html(html: str | None) -> str | None:
    if html is None:
        return None
    chars, pos = [], 0
    while pos < len(html):
        markup_end = _find_markup_end(html, pos)
        chars.append(" " if markup_end else html[pos])
        pos = markup_end or pos + 1
    decoded = regex.sub(
        r"&(amp|lt|gt|quot|#39|nbsp);",
        lambda match: _ENTITIES[match[1]],
        "".join(chars),
    )
    return regex.sub(r"[ \t\r\n]+", " ", decoded).strip(" ")


def _find_markup_end(html: str, start: int) -> int | None:
    if not regex.match(r"<[A-Za-z/!]", html[start : start + 2]):
        return None
    if html.startswith("<!--", start) and "-->" in html[start + 4 :]:
        return html.index("-->", start + 4) + 3
    opening_tag = regex.match(r"(?i)<(script|style)[\s/>]", html[start : start + 8])
    closing_tag = opening_tag and regex.search(
        rf"(?i)</{opening_tag[1]}\s*>", html, pos=start
    )
    if closing_tag:
        return closing_tag.end()
    return html.find(">", start) + 1 or None


def tokenize(html: str | None) -> list[str]:
    return WORD_PATTERN.findall((strip_html(html) or "").lower())


def stem(word: str) -> str:
    if regex.fullmatch("[a-z]{3,}", word):
        return _stem_english(word)
    return (
        _stem_russian(word.replace("ё", "е"))
        if regex.fullmatch("[а-яё]+", word)
        else word
    )


def _cv_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _longest_suffix(word: str, suffixes) -> str:
    return max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )


# Porter stemmer steps 2, 3 and 4 as suffix>replacement rules, each with the measure that the stem must exceed.
PORTER_STEPS = [
    (
        "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize "
        "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble",
        0,
    ),
    ("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>", 0),
    (
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>",
        1,
    ),
]


def _stem_english(word: str) -> str:
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    suffix = _longest_suffix(word, ("eed", "ed", "ing"))
    base = word.removesuffix(suffix)
    if suffix == "eed":
        word = word[:-1] if _measure(base) else word
    elif suffix and "v" in _cv_pattern(base):
        if base.endswith(("at", "bl", "iz")):
            word = base + "e"
        elif (
            base[-1] == base[-2:-1]
            and _cv_pattern(base).endswith("cc")
            and base[-1] not in "lsz"
        ):
            word = base[:-1]
        else:
            word = base + "e" if _measure(base) == 1 and _ends_with_cvc(base) else base
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, measure_threshold in PORTER_STEPS:
        replacements = dict(rule.split(">") for rule in rules.split())
        suffix = _longest_suffix(word, replacements)
        base = word.removesuffix(suffix)
        if (
            suffix
            and _measure(base) > measure_threshold
            and (suffix != "ion" or base.endswith(("s", "t")))
        ):
            word = base + replacements[suffix]
    if word.endswith("e") and _measure(word[:-1]) > _ends_with_cvc(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


# Snowball Russian stemmer suffixes. Those before the "|" only match when preceded by а or я.
RUSSIAN_SUFFIXES = {
    "gerund": "в вши вшись | ив ивши ившись ыв ывши ывшись",
    "reflexive": "| ся сь",
    "adjective": "| ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
    "participle": "ем нн вш ющ щ | ивш ывш ующ",
    "verb": "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно | ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым "
    "ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
    "noun": "| а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах "
    "иях ях ы ь ию ью ю ия ья я",
}


def _stem_russian(word: str) -> str:
    pattern = "".join("v" if letter in "аеиоуыэюя" else "c" for letter in word)
    rv_start = pattern.find("v") + 1 or len(word)
    r2_prefix_match = regex.match(".*?vc.*?vc", pattern)
    prefix, rv = word[:rv_start], word[rv_start:]

    def strip_suffix(suffix_class: str) -> bool:
        nonlocal rv
        conditional_suffixes, unconditional_suffixes = (
            group.split() for group in RUSSIAN_SUFFIXES[suffix_class].split("|")
        )
        suffix = _longest_suffix(rv, conditional_suffixes + unconditional_suffixes)
        if not suffix or (
            suffix in conditional_suffixes
            and not rv.removesuffix(suffix).endswith(("а", "я"))
        ):
            return False
        rv = rv.removesuffix(suffix)
        return True

    if not strip_suffix("gerund"):
        strip_suffix("reflexive")
        if strip_suffix("adjective"):
            strip_suffix("participle")
        elif not strip_suffix("verb"):
            strip_suffix("noun")
    rv = rv.removesuffix("и")
    suffix = _longest_suffix(rv, ("ост", "ость"))
    if r2_prefix_match and rv_start + len(rv) - len(suffix) >= r2_prefix_match.end():
        rv = rv.removesuffix(suffix)
    suffix = _longest_suffix(rv, ("ейш", "ейше", "ь"))
    rv = rv.removesuffix(suffix)
    return prefix + (rv[:-1] if suffix != "ь" and rv.endswith("нн") else rv)
