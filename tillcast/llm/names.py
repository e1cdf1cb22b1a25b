"""Name and alphabet lookup tables for the personal data (PII) operator."""

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Agnieszka Alice Amélie Ana Anna Barbara Camille Carmen Claire Elena
        Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Katarzyna Laura Linda Lucía
        Maria María Marie Mary Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "LATIN",
        MALE,
    ): """Andreas Andrew Antonio Carlos Charles Daniel David François Hans Jacques
        James Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel Paul
        Peter Pierre Piotr Richard Robert Stefan Thomas Tomasz William Wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος".split(),
}
GENDERS = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Honorifics mapped to the gender they indicate.
TITLES = {
    **dict.fromkeys(
        "Frau Madame Miss Mlle Mme Mrs Ms Pani Señora Sra Srta".split(), FEMALE
    ),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# Consonants and vowels used to generate surrogate words.
ALPHABETS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфх", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αειο"),
}
# Suffixes for surrogate given names, by script and gender.
GIVEN_NAME_ENDINGS = {
    ("LATIN", FEMALE): "na",
    ("LATIN", MALE): "ro",
    ("CYRILLIC", FEMALE): "на",
    ("CYRILLIC", MALE): "мир",
    ("GREEK", FEMALE): "να",
    ("GREEK", MALE): "νος",
}
# Surname and patronymic suffixes that must be preserved because they indicate gender.
SURNAME_ENDINGS = (
    """ová ska ski вич вна ев ева ин ина ов ова ская ский ας ης ος ου""".split()
)
