"""Regex patterns for PII detection. Identifiers are matched by format, and names by a given name or title."""

from __future__ import annotations

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# If two patterns match at the same position, the one listed first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,256}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}+",
    "card": r"(?<![\w+]|\d[.,-])(?:\d{4}(?:[ -]?\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{5})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,14})(?!\d)",
}

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary María
        Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques
        James Javier John Joseph José Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Paul Peter
        Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
}

_TITLE = (
    r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?)\.?|Miss|Herrn?|Frau|Señora?|Monsieur|Madame"
)
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_SURNAME = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"

# Matches a surname preceded by a title or given names. Group 1 captures the name without the title.
FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{_TITLE}) ){{1,3}}+|(?=(?:{_GIVEN_NAME}) \p{{Lu}}\p{{L}}))"
    rf"((?:(?:{_GIVEN_NAME}) ){{0,3}}{_SURNAME})(?!\p{{L}})"
)

# Captures a surname's stem and its optional gendered suffix.
STEM_AND_SUFFIX_PATTERN = (
    r"^(.{2,}?)(ов|ова|ев|ева|ин|ина|ский|ская|ski|ska|ová|ος|ου|ης|η|ας)?$"
)

# Consonants and vowels for generating synthetic words. No gendered suffix ends in one of these consonants.
LETTERS_BY_SCRIPT = {
    "Cyrillic": ("бгдзклмпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτ", "αειο"),
    "Latin": ("bdfgklmnprstvz", "aeiou"),
}
