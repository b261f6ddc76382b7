"""Common personal names by script and gender, and the titles that precede a name."""

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"
UNKNOWN = "given_name"

NAMES = {
    "LATIN": {
        FEMALE: """Aisha Alice Amanda Amy Ana Angela Ann Anna Anne Barbara Camille Carmen Catherine Claire Elena
            Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Kate Laura Linda
            Lisa Lucía Margaret Maria María Marie Mary Mei Michelle Nancy Nicole Olga Olivia Patricia Priya Rachel
            Rebecca Sabine Sandra Sara Sarah Sofia Sophie Susan Yuki""".split(),
        MALE: """Adam Ahmed Alexander Ali Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher
            Daniel David Diego Edward Eric François George Hans Henry Hiroshi Ivan Jacques James Jason Javier Jean John
            José Joseph Juan Kevin Klaus Kwame Louis Luis Marco Mark Matthew Michael Miguel Mohammed Omar Paul Pedro
            Peter Pierre Rahul Richard Robert Ryan Stefan Steven Thomas Wei William""".split(),
        FAMILY: """Anderson Becker Bernard Brown Chen Clark Cohen Davis Dubois Fernández Fischer García González Gupta
            Hernández Jackson Johnson Jones Khan Kim Kowalski Kumar Laurent Lee Li Liu López Martin Martínez Meyer
            Miller Moore Moreau Müller Nguyen Okafor Patel Pérez Rodríguez Romero Rossi Santos Sato Schmidt Schneider
            Sharma Silva Singh Smith Suzuki Tanaka Taylor Thompson Torres Tran Walker Wang Weber Williams Wilson Yilmaz
            Zhang""".split(),
    },
    "CYRILLIC": {
        FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
        FAMILY: "Волков Иванов Козлов Кузнецов Морозов Новиков Петров Попов Смирнов Соколов".split(),
    },
    "GREEK": {
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
        MALE: "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
        FAMILY: "Αντωνόπουλος Βλάχος Γεωργόπουλος Δημόπουλος Νικολόπουλος Παπαδόπουλος".split(),
    },
}

# Consonants and vowels used to generate more names once the lists are exhausted.
SYLLABLE_LETTERS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτφ", "αεηιο"),
}

# (masculine, feminine) suffixes of gendered family names.
FAMILY_ENDINGS = (
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ский", "ская"),
    ("ος", "ου"),
)

TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Srta Госпожа Κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), MALE
    ),
    **dict.fromkeys("Mx Dr Prof Professor".split(), UNKNOWN),
}

# Lowercase particles that occur within family names.
PARTICLES = "al bin da de del della den der di dos du la le ten ter van von zu".split()

# Context cues: phrases that precede a person's name, and verbs that follow one.
INTRODUCTIONS = (
    "my name is",
    "je m'appelle",
    "ich heiße",
    "mein name ist",
    "me llamo",
    "signed by",
    "written by",
)
SPEECH_VERBS = "added asked explained replied said says told wrote sagte schrieb dijo déclare".split()

# Names that are also common words, and capitalised words that often appear next to a name but are not part of it.
AMBIGUOUS_NAMES = """baker bell bill black brown bush cook day fox frank grace gray green hall hill hope king little long
    mark may page price rich rose stone west white will wood young""".split()
NAME_STOPWORDS = """a after airport and ask at avenue but by call college company contact dear for foundation from hello hi
    hospital hotel however if in inc institute license ltd meet no of on please road school so street thanks the then to
    university when with yes""".split()
