"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

import unicodedata

import regex

# Lowercase Cyrillic, Greek and phonetic letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Digits and symbols used as leetspeak for a letter. The digit 1 can mean either i or l, so it is
# left for the matcher to resolve.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
AMBIGUOUS_DIGIT, AMBIGUOUS_LETTERS = "1", "il"

CONFUSABLES_TABLE = {
    ord(character): letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter, characters in table.items()
    for character in characters
}
INVISIBLE = regex.compile(r"\p{Cf}")
# $, @ and ! count as letters only before a letter or digit; @ and ! must also follow one.
PUNCTUATION = regex.compile(r"[^\w\n$@!]|_|[$@!](?!\w)|(?<!\w)[@!]")
NUMBER = regex.compile(r"\$?\b\d+\b")


def normalize_words(words: list[str]) -> list[str]:
    """Normalize each whitespace-free token into space-separated, deobfuscated lowercase words.

    Accents are kept because they distinguish words. Numbers become ``#`` rather than being decoded.
    """
    text = INVISIBLE.sub("", unicodedata.normalize("NFKC", "\n".join(words)).casefold())
    text = NUMBER.sub("#", PUNCTUATION.sub(" ", text)).translate(CONFUSABLES_TABLE)
    return [" ".join(line.split()) for line in text.split("\n")][: len(words)]


def normalize_phrase(phrase: str) -> str:
    """Normalize the words of a phrase and join them with single spaces."""
    return " ".join(filter(None, normalize_words(phrase.split())))
