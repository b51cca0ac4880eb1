"""Regex patterns that detect and classify PII and credentials in text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
    when,
)

NameLists = Sequence[Sequence[str]]

# Common given names, grouped by script and gender. Replacements come only from the same list.
GIVEN_NAMES: NameLists = (
    "Aisha Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Claire Claudia Elena "
    "Elizabeth Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia "
    "Karen Katharina Laura Linda Lisa Lucia Margaret Maria María Marie Mary Michelle Monika "
    "Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sophie Susan Ursula".split(),
    "Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David "
    "François George Giuseppe Hans Hiroshi Jacques James Javier Jean John Jorge José Joseph Juan "
    "Jürgen Kevin Klaus Louis Luis Matthew Michael Miguel Mohammed Nicolas Omar Paul Peter "
    "Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
)
MAX_GIVEN_NAMES = 5000
# Titles and introductory phrases that precede a name, and particles that occur within names.
_SHORT_TITLES = "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra".split()
_TITLES = "Miss Herr Frau Monsieur Madame Señor Señora".split()
_INTRODUCTIONS = (
    "my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут"
)
_PARTICLES = "van|van de[nr]|von|von der|de|de la|del|da|di|du|bin"
# Variable names that hold credentials, and prefixes of common API keys and tokens.
_SECRET_NAMES = "token|secret|password|passwd|key"
KEY_PREFIX = "AKIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
WEB_TOKEN_PREFIX = "eyJ"

_WORD_START = r"(?<![\p{L}\p{M}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{M}\p{N}_])"
_TITLE = rf"(?:(?:{'|'.join(_SHORT_TITLES)})\.?|{'|'.join(_TITLES)})"
_CAPITALIZED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_NAME_INFIX = rf"(?:\p{{Lu}}\. ?)?(?:\p{{Lu}}\. )?(?:(?:{_PARTICLES}) )?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"

# Patterns that identify an entity type by format alone, most specific first.
_EMAIL = r"[\p{L}\p{M}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
_NUMBER_PATTERNS = {
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}"
    ),
}
_CODE_PATTERNS = {
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6": (
        rf"{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|[23]\p{{XDigit}}{{3}}(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}"
    ),
    "mac_address": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
}
_KEY_PATTERNS = (
    rf"(?:{KEY_PREFIX})[\w-]{{16,}}+",
    rf"{WEB_TOKEN_PREFIX}[\w-]{{8,1024}}+\.[\w-]{{8,}}+\.[\w-]{{8,}}+",
)

# Patterns that identify a credential by its context. Each runs its cheapest check first.
_NOT_PLAIN_WORD = r"(?=[a-zA-Z_+/-]*+\d|\p{XDigit}{16})"
_CONTEXTUAL_SECRET_PATTERNS = (
    r"""(?<=["'=:]|[=:] )"""
    rf"""(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?){_NOT_PLAIN_WORD}[\w+/-]{{8,}}+""",
    rf"(?<=Bearer ){_NOT_PLAIN_WORD}[\w+/-]{{16,}}+",
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[a-zA-Z\d+/=\r\n]{32,}",
)
_NON_NAME_PATTERN = "|".join(
    [
        rf"(?=[a-zA-Z]{{0,64}}+[^\s,])(?:{_EMAIL}|{'|'.join(_CODE_PATTERNS.values())})",
        rf"(?=[\w-]{{11}})(?:{'|'.join(_KEY_PATTERNS)})",
        rf"(?=[\d+(])(?:{'|'.join(_NUMBER_PATTERNS.values())})",
        *_CONTEXTUAL_SECRET_PATTERNS,
    ]
)


class EntityDetector:
    """Detects entity mentions in text.

    Each part of a name is a separate mention, excluding initials and particles such as "van".
    A name starts with one of `given_names` before another capitalized word, or follows a title or
    an introduction. It includes up to two more parts, and unlisted parts are labelled ``surname``.
    """

    def __init__(self, given_names: NameLists = GIVEN_NAMES) -> None:
        given_pattern = _build_trie_regex(_validate_given_names(given_names))
        prefix_pattern = (
            f"{_WORD_START}(?:{_TITLE}|(?iu:{_INTRODUCTIONS})|{given_pattern})"
        )
        self._name = (
            rf"(?=\p{{Lu}}[\p{{Ll}}'’])(?:{given_pattern}(?= {_NAME_INFIX}{_CAPITALIZED_WORD})"
            r"|(?<=\p{Ll} |\p{Lu}\p{Ll}{0,3}\. )"
            rf"(?<={prefix_pattern} (?:{_CAPITALIZED_WORD} )?{_NAME_INFIX})(?!{_TITLE}{_WORD_END}){_CAPITALIZED_WORD})"
        )
        name_patterns = {"given_name": given_pattern, "surname": _CAPITALIZED_WORD}
        self._shapes = {
            "email": _EMAIL,
            **_NUMBER_PATTERNS,
            **_CODE_PATTERNS,
            **name_patterns,
        }

    def has_mentions(self, text: Column) -> Column:
        """Return whether the text contains any entity mention, or false for null text."""
        pattern = f"{_WORD_START}(?:{_NON_NAME_PATTERN}|{self._name}){_WORD_END}"
        return coalesce(text.rlike(pattern), lit(False))

    def pattern_for(self, text: Column) -> Column:
        """Build a regex for the text's mentions, including standalone parts of detected names."""
        name_pattern = f"{_WORD_START}{self._name}{_WORD_END}"
        names = array_distinct(regexp_extract_all(text, lit(name_pattern), 0))
        alternatives = concat_ws(
            "|", lit(_NON_NAME_PATTERN), sort_array(names, asc=False)
        )
        return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(f"){_WORD_END}"))

    def kind_of(self, mention: Column) -> Column:
        """Return the mention's entity type, defaulting to ``secret`` if no format matches."""
        patterns = self._shapes.items()
        kinds = (
            when(mention.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in patterns
        )
        return coalesce(*kinds, lit("secret"))


def _validate_given_names(given_names: NameLists) -> list[str]:
    names = [name for name_list in given_names for name in name_list]
    if not names or min(map(len, given_names)) < 2 or len(set(names)) < len(names):
        raise ValueError(
            "each list of given names needs two or more, and no name may come twice"
        )
    if len(names) > MAX_GIVEN_NAMES:
        raise ValueError(f"at most {MAX_GIVEN_NAMES} given names fit in the patterns")
    if invalid := [
        name for name in names if not (name.isalpha() and name.istitle() and name[1:])
    ]:
        raise ValueError(
            f"given names must be single capitalized words, unlike {invalid[0]!r}"
        )
    return names


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of `words`, testing each shared prefix only once."""
    suffixes_by_char = defaultdict(list)
    for word in sorted(words, reverse=True):
        suffixes_by_char[word[:1]].append(word[1:])
    alternatives = [
        char and re.escape(char) + _build_trie_regex(suffixes)
        for char, suffixes in suffixes_by_char.items()
    ]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )
