"""Regex patterns for detecting person names.

A candidate name is up to four capitalized words, optionally with initials and particles between them. Places and
products match that pattern too, so an additional signal is required: a title, a common given name or surname, or a
context cue directly before or after it. Names without any of these are not detected.
"""

import re

# Common given names by script and gender, used both for detection and as the surrogate pool.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Giulia"
        " Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle"
        " Nancy Olivia Patricia Priya Sandra Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward Francisco George Giovanni"
        " Henry Jacques James Javier John Jorge Joseph Juan Kevin Klaus Luis Marco Matthew Michael Miguel Mohammed Omar"
        " Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Titles that precede a name, keyed by implied gender.
TITLES = {
    "female": "Mrs. Mrs Ms. Miss Frau Madame Mme Señora Sra. г-жа",
    "male": "Mr. Mr Herr Monsieur Señor Sr. г-н",
    "unknown": "Dr. Prof.",
}

# Common surnames and typical surname suffixes.
_SURNAMES = (
    "Ali Anderson Brown Chen Davis Dubois García Garcia Ivanov Jackson Johnson Jones Khan Kim Kumar Lee Martin Miller"
    " Moore Müller Nguyen Patel Rossi Schmidt Silva Singh Smith Taylor Thompson Wang Williams Wilson Zhang"
)
_SURNAME_ENDINGS = "ski ska escu enko mann sson ndez guez ская ский ова ева"

_SURNAME_PARTICLES = "al bin da de del della der di du la van von"

# Context cues before and after a name that indicate a person. Underscores represent spaces.
_CUES_BEFORE = "attn: author: contact dear hello hi i_am met name: name_is named regards, signed thanks_to written_by"
_CUES_AFTER = "added asked died explained replied said says told was_born wrote writes"

# Words that are capitalized only because they start a sentence.
_SENTENCE_STARTERS = (
    "A After Also An And As At But By Contact Dear For From Hello Hi If In Later Meanwhile Now On Our Signed So That"
    " The Then This To Today When While With Yesterday"
)

# Names that are also verbs, and the following words that indicate verb usage.
_VERB_LIKE_NAMES = "Bill Chase Cook Grant Mark May Pat Rob Sue Will"
_WORDS_AFTER_VERBS = "I a an he her him it me my our she that the them there these they this those us we you your"


def _build_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(re.escape(word.replace('_', ' ')) for words in word_lists for word in words.split())})"


_TITLE = _build_alternation(*TITLES.values())
_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}+(?:[-']?\p{Lu}\p{Ll}{1,30}+)?"
_SURNAME = rf"(?:{_NAME}|\p{{Lu}}{{3,30}}+)"
_INITIAL = r"\p{Lu}\."
_SURNAME_SEPARATOR = rf" (?:{_build_alternation(_SURNAME_PARTICLES)} ){{0,2}}"
_REST_OF_NAME = rf"(?: (?:{_INITIAL}|{_NAME})){{0,2}}{_SURNAME_SEPARATOR}{_SURNAME}"
_FIRST_NAME = (
    rf"(?!{_build_alternation(_SENTENCE_STARTERS)} |{_TITLE} ){_NAME}(?! {_TITLE} )"
)

_PERSON_ALTERNATIVES = (
    rf"{_TITLE} (?:{_NAME}{_REST_OF_NAME}|{_SURNAME})",
    rf"{_build_alternation(*GIVEN_NAMES.values())}{_REST_OF_NAME}",
    rf"(?<=\b(?i:{_build_alternation(_CUES_BEFORE)}) ){_FIRST_NAME}{_REST_OF_NAME}",
    rf"{_FIRST_NAME}{_REST_OF_NAME}(?= {_build_alternation(_CUES_AFTER)}\b)",
    rf"{_FIRST_NAME}(?: {_INITIAL})?{_SURNAME_SEPARATOR}{_NAME}(?<= {_build_alternation(_SURNAMES)}|{_build_alternation(_SURNAME_ENDINGS)})",
)

# The lookahead rejects most positions cheaply, before any alternative is tried.
PERSON_PATTERN = rf"(?=г-|\p{{Lu}}[\p{{L}}'-]{{1,62}}+\.?{_SURNAME_SEPARATOR}\p{{Lu}})(?:{'|'.join(_PERSON_ALTERNATIVES)})"
MAX_NAME_PARTS = 4

# Matches one part of a `PERSON_PATTERN` match: group 1 is the prefix and group 2 is the word or initial.
NAME_PART_PATTERN = rf"(^{_TITLE} |^|\.?{_SURNAME_SEPARATOR})(\p{{Lu}}[^ .]*)"

# Matches an ambiguous name used as a verb, as in "Will you come?".
VERB_USAGE_PATTERN = rf"{_build_alternation(_VERB_LIKE_NAMES)} {_build_alternation(_WORDS_AFTER_VERBS)}\b"
