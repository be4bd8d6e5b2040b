"""Reference data for personal names in the Latin, Cyrillic and Greek scripts."""

from typing import NamedTuple

FEMALE, MALE = "female_name", "male_name"
# GIVEN is a given name whose gender cannot be inferred from the name lists or a title.
GIVEN, FAMILY = "given_name", "family_name"


class NameScript(NamedTuple):
    """A script's letters for generating names, with suffixes and common given names by gender."""

    vowels: str
    consonants: str
    endings: dict[str, str]
    given_names: dict[str, list[str]]


# Keyed by the first word of the Unicode character names of each script's letters.
SCRIPTS = {
    "LATIN": NameScript(
        "aeiou",
        "bdfgklmnprstvz",
        {FEMALE: "a", MALE: "o"},
        {
            FEMALE: """
                alice amanda amelia anna barbara camille carmen carol charlotte chloé claire claudia
                elena elizabeth emily emma fatima françoise giulia hannah helen ingrid isabel jane
                jennifer jessica julia karen katharina laura linda lisa lucía margaret maria marie
                mary maría monika nancy nathalie olivia patricia petra priya rachel rebecca sabine
                sandra sarah sofia sophie susan ursula valentina""".split(),
            MALE: """
                ahmed alejandro alexander andreas andrew anthony antonio bob brian carlos charles
                christopher daniel david diego edward françois george giovanni hans henry jacques
                james javier john joseph josé juan jürgen kevin klaus luis manuel marco matthew
                michael miguel mohammed nicolas pablo paul pedro peter philippe pierre richard
                robert stefan steven thomas william wolfgang""".split(),
        },
    ),
    "CYRILLIC": NameScript(
        "аеиоу",
        "бвгдзклмнпрст",
        {FEMALE: "а", MALE: "ий"},
        {
            FEMALE: """
                анастасия анна дарья екатерина елена ирина людмила мария наталья ольга светлана
                татьяна юлия""".split(),
            MALE: """
                александр алексей андрей борис владимир дмитрий иван михаил николай павел пётр
                сергей юрий""".split(),
        },
    ),
    "GREEK": NameScript(
        "αειο",
        "βγδκλμνπρτφ",
        {FEMALE: "α", MALE: "ος"},
        {
            FEMALE: "αγγελική βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
            MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος πέτρος χρήστος".split(),
        },
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics, optionally followed by a full stop.
GENDER_BY_TITLE = {
    **dict.fromkeys(
        "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), GIVEN),
}

# Self-introduction phrases that precede a name, matched case-insensitively.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Gendered surname suffixes, longest first. Surrogates preserve them.
SURNAME_SUFFIXES = "ская ский ева ина ова cka cki ska ski ев ин ов ας ης ος ου".split()
