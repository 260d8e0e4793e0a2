"""Common given names, honorifics, and components for generating synthetic surnames."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Lowercase name data for one writing system. ``name`` is the Unicode script name."""

    name: str
    female: list[str]
    male: list[str]
    consonants: str
    vowels: str
    surname_ending: str
    female_surname_ending: str


SCRIPTS = [
    Script(
        "Latin",
        female="""alice amelia anna barbara carmen catherine charlotte claudia elena elizabeth emily emma
        francesca gabriela hannah isabel jane jennifer jessica julia katharina laura linda lucia margaret maria
        marie mary monika nathalie olivia patricia sabine sandra sarah sofia sophie susan ursula valentina""".split(),
        male="""alejandro andreas andrew antonio carlos charles daniel david diego edward francisco françois
        george giovanni henry jacques james javier john joseph josé juan klaus luis manuel matthew michael miguel
        nicolas oliver paul pedro peter philippe pierre richard robert thomas william wolfgang""".split(),
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        surname_ending="son",
        female_surname_ending="son",
    ),
    Script(
        "Cyrillic",
        female="анастасия анна дарья екатерина елена ирина людмила мария наталья ольга светлана татьяна".split(),
        male="александр алексей андрей борис владимир дмитрий иван михаил николай павел пётр сергей".split(),
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        surname_ending="нов",
        female_surname_ending="нова",
    ),
    Script(
        "Greek",
        female="αγγελική βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία χριστίνα".split(),
        male="αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος".split(),
        consonants="βγδζκλμνπρστ",
        vowels="αειου",
        surname_ending="λάκης",
        female_surname_ending="λάκη",
    ),
]

FEMALE_NAMES = [name for script in SCRIPTS for name in script.female]
MALE_NAMES = [name for script in SCRIPTS for name in script.male]

FEMALE_TITLES = (
    "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Госпожа госпожа Κυρία κυρία".split()
)
MALE_TITLES = "Mr Sir Monsieur Herr Herrn Señor Господин господин Κύριος κύριος".split()
OTHER_TITLES = "Dr Prof Doctor Professor".split()

# Context phrases that mark the next two capitalised words as a person's name, and surname particles.
NAME_CONTEXT_PHRASES = """my name is|his name is|her name is|full name:|signed by|written by|regards,|sincerely,|je m'appelle
ich heiße|mein name ist|me llamo|mi nombre es|меня зовут|με λένε""".replace(
    "\n", "|"
).split(
    "|"
)
PARTICLES = "al bin da de del della den der di du la le ten ter van von".split()
STREET_TYPES = "Street Avenue Road Lane Drive Boulevard St Ave Rd Blvd".split()

# Matches the feminine endings of Russian and Greek surnames.
FEMALE_SURNAME_SUFFIX = "(?:[вн]а|ая|[αάηή]|ο[υύ])$"
